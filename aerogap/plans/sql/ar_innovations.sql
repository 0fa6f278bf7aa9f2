-- Latent innovations D[t] - phi * D[t-1] on every day after the first, per imported fit and series.
WITH {{clean}},
{{kept_draws}},
{{fit_frame}},
days AS (SELECT CAST(d AS DATE) AS day
         FROM generate_series(DATE '2017-01-01', DATE '2022-12-31', INTERVAL 1 DAY) AS t(d)),
path AS (
  SELECT f.fit_id, s.series, CAST(s.code AS INTEGER) AS code, d.day, coalesce(r.latent, 0) AS latent
  FROM fits AS f CROSS JOIN series_levels AS s CROSS JOIN days AS d
  LEFT JOIN frame AS r ON r.network = f.network AND r.series = s.series AND r.day = d.day),
lagged AS (
  SELECT fit_id, series, code, day, latent,
         lag(latent) OVER (PARTITION BY fit_id, series ORDER BY day) AS previous
  FROM path)
SELECT l.fit_id, l.series, l.day,
       l.latent - (SELECT v FROM med AS m WHERE m.fit_id = l.fit_id AND m.param = 'arcoef_phi'
                   AND m.idx = CAST(l.code AS VARCHAR)) * l.previous AS innovation
FROM lagged AS l WHERE l.day > DATE '2017-01-01'
