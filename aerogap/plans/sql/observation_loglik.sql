-- Gamma log likelihood (with constants) of each imported fit's observed daily means, per series.
WITH {{clean}},
{{kept_draws}},
{{fit_frame}},
terms AS (
  SELECT e.fit_id, e.series, e.y, exp(mu + seasonal + trend_term + weekday + latent) AS mean_level,
         (SELECT v FROM med AS m JOIN series_levels AS s ON m.idx = CAST(s.code AS VARCHAR)
          WHERE m.fit_id = e.fit_id AND m.param = 'alpha' AND s.series = e.series) AS shape
  FROM effects AS e)
SELECT fit_id, series, count(*) AS n,
       sum(shape * ln(shape / mean_level) - lgamma(shape) + (shape - 1) * ln(y) - shape * y / mean_level)
         AS loglik
FROM terms GROUP BY fit_id, series
