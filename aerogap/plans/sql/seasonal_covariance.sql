-- Latent innovation covariance of every imported fit, day and pair of series.
WITH {{kept_draws}},
{{fit_sigma}}
SELECT fit_id, day, i, j, value FROM sigma
