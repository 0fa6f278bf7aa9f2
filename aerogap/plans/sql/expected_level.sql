-- Expected daily level of each observed series-day of each imported fit.
WITH {{clean}},
{{kept_draws}},
{{fit_frame}}
SELECT fit_id, series, day, mu + seasonal + trend_term + weekday + latent AS log_lambda,
       exp(mu + seasonal + trend_term + weekday + latent) AS lambda
FROM effects
