-- Median parameters of every imported fit, and the positive daily frame of each network with
-- codes, calendar features and the latent term D (log y less its network-series mean).
med AS (SELECT fit_id, network, param, idx, median(value) AS v FROM kept GROUP BY ALL),
fits AS (SELECT DISTINCT fit_id, network FROM kept),
frame AS (
  SELECT d.network, d.series, CAST(s.code AS INTEGER) AS code, d.day, d.y,
         ln(d.y) - avg(ln(d.y)) OVER (PARTITION BY d.network, d.series) AS latent,
         isodow(d.day) AS dow,
         (date_diff('day', DATE '2017-01-01', d.day) + 1 - 1096) / 2091.5 AS trend,
         2 * pi() * date_diff('day', DATE '1970-01-01', d.day) / 365.25 AS a
  FROM (SELECT network, series, day, avg(value) AS y FROM clean GROUP BY ALL) AS d
  JOIN series_levels AS s ON d.series = s.series
  WHERE d.y > 0 AND d.day BETWEEN DATE '2017-01-01' AND DATE '2022-12-31'),
effects AS (
  SELECT f.fit_id, r.series, r.day, r.y, r.latent, r.trend,
         coalesce((SELECT v FROM med AS m WHERE m.fit_id = f.fit_id AND m.param = 'miu'
                   AND m.idx = CAST(r.code AS VARCHAR)), 0) AS mu,
         coalesce((SELECT v FROM med AS m WHERE m.fit_id = f.fit_id AND m.param = 'betas'
                   AND m.idx = r.code || ',1'), 0) * cos(r.a)
         + coalesce((SELECT v FROM med AS m WHERE m.fit_id = f.fit_id AND m.param = 'betas'
                     AND m.idx = r.code || ',2'), 0) * cos(2 * r.a)
         + coalesce((SELECT v FROM med AS m WHERE m.fit_id = f.fit_id AND m.param = 'betas'
                     AND m.idx = r.code || ',3'), 0) * sin(r.a)
         + coalesce((SELECT v FROM med AS m WHERE m.fit_id = f.fit_id AND m.param = 'betas'
                     AND m.idx = r.code || ',4'), 0) * sin(2 * r.a) AS seasonal,
         coalesce((SELECT v FROM med AS m WHERE m.fit_id = f.fit_id AND m.param = 'factor_trend'
                   AND m.idx = CAST(r.code AS VARCHAR)), 0) * r.trend AS trend_term,
         coalesce((SELECT v FROM med AS m WHERE m.fit_id = f.fit_id AND m.param = 'factor_w'
                   AND m.idx = r.code || ',' || r.dow), 0) AS weekday
  FROM fits AS f JOIN frame AS r ON f.network = r.network)
