-- Each observed series-day of each imported fit with its terms at the fit's median parameters.
WITH {{clean}},
{{kept_draws}},
{{fit_frame}}
SELECT fit_id, series, day, y, mu, seasonal, trend_term, weekday, latent FROM effects
