WITH posterior_draws AS (SELECT * FROM saved_draws), {{kept_draws}}, {{clean}},
hidden AS ({{holdout_all}}),
daily AS (SELECT network, series, day, avg(value) AS y FROM clean GROUP BY network, series, day),
spans AS (
  SELECT network, unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY))
         AS day
  FROM clean GROUP BY network),
terms AS (
  SELECT fit_id, network, scenario, chain, iteration, param,
         CAST(split_part(idx, ',', 1) AS INT) AS i, TRY_CAST(split_part(idx, ',', 2) AS INT) AS j, value
  FROM kept),
days AS (
  SELECT k.fit_id, k.network, k.scenario, l.series, l.code, CAST(s.day AS DATE) AS day, c.y,
         c.y IS NULL OR h.day IS NOT NULL AS missing,
         date_diff('day', DATE '2017-01-01', s.day) + 1 AS t,
         2 * pi() * date_diff('day', DATE '1970-01-01', s.day) / 365.25 AS a
  FROM (SELECT DISTINCT fit_id, network, scenario FROM kept) AS k JOIN spans AS s ON s.network = k.network
  JOIN (SELECT DISTINCT network, series FROM daily WHERE y IS NOT NULL) AS e ON e.network = k.network
  JOIN series_levels AS l ON l.series = e.series
  LEFT JOIN daily AS c ON (c.network, c.series, c.day) = (k.network, l.series, CAST(s.day AS DATE))
  LEFT JOIN hidden AS h ON (h.network, h.scenario, h.series, h.day)
    = (k.network, k.scenario, l.series, CAST(s.day AS DATE)) AND h.station IS NULL),
years AS (
  SELECT fit_id, network, scenario, series, year(day) AS year, count(*) AS n_days,
         count(*) FILTER (missing) AS n_missing, coalesce(sum(y) FILTER (NOT missing), 0) AS present,
         avg(y) FILTER (NOT missing) AS naive_mean, avg(y) AS true_mean
  FROM days GROUP BY ALL),
drawn AS (
  SELECT d.fit_id, d.series, year(d.day) AS year, s.chain, s.iteration,
         exp(m.value + cos(d.a) * b1.value + cos(2 * d.a) * b2.value + sin(d.a) * b3.value
             + sin(2 * d.a) * b4.value + r.value * (d.t - 1096) / 2091.5 + w.value + s.value) AS p
  FROM days AS d
  JOIN terms AS s ON s.fit_id = d.fit_id AND s.param = 'factor_d' AND s.i = d.t AND s.j = d.code
  JOIN terms AS m ON (m.fit_id, m.chain, m.iteration) = (s.fit_id, s.chain, s.iteration)
    AND m.param = 'miu' AND m.i = d.code
  JOIN terms AS r ON (r.fit_id, r.chain, r.iteration) = (s.fit_id, s.chain, s.iteration)
    AND r.param = 'factor_trend' AND r.i = d.code
  JOIN terms AS w ON (w.fit_id, w.chain, w.iteration) = (s.fit_id, s.chain, s.iteration)
    AND w.param = 'factor_w' AND w.i = d.code AND w.j = isodow(d.day)
  JOIN terms AS b1 ON (b1.fit_id, b1.chain, b1.iteration) = (s.fit_id, s.chain, s.iteration)
    AND b1.param = 'betas' AND b1.i = d.code AND b1.j = 1
  JOIN terms AS b2 ON (b2.fit_id, b2.chain, b2.iteration) = (s.fit_id, s.chain, s.iteration)
    AND b2.param = 'betas' AND b2.i = d.code AND b2.j = 2
  JOIN terms AS b3 ON (b3.fit_id, b3.chain, b3.iteration) = (s.fit_id, s.chain, s.iteration)
    AND b3.param = 'betas' AND b3.i = d.code AND b3.j = 3
  JOIN terms AS b4 ON (b4.fit_id, b4.chain, b4.iteration) = (s.fit_id, s.chain, s.iteration)
    AND b4.param = 'betas' AND b4.i = d.code AND b4.j = 4
  WHERE d.missing),
filled AS (
  SELECT y.fit_id, y.series, y.year, (any_value(y.present) + sum(d.p)) / any_value(y.n_days) AS m
  FROM drawn AS d JOIN years AS y ON (y.fit_id, y.series, y.year) = (d.fit_id, d.series, d.year)
  GROUP BY y.fit_id, y.series, y.year, d.chain, d.iteration HAVING count(*) = any_value(y.n_missing)),
estimated AS (
  SELECT fit_id, series, year, avg(m) AS m, quantile_cont(m, 0.025) AS lower, quantile_cont(m, 0.975) AS upper
  FROM filled GROUP BY fit_id, series, year)
SELECT y.fit_id, y.network, y.scenario, y.series, CAST(y.year AS INT) AS year, y.n_days, y.n_missing,
       CASE WHEN y.n_missing = 0 THEN y.true_mean ELSE e.m END AS estimate,
       CASE WHEN y.n_missing = 0 THEN y.true_mean ELSE e.lower END AS lower,
       CASE WHEN y.n_missing = 0 THEN y.true_mean ELSE e.upper END AS upper, y.naive_mean, y.true_mean
FROM years AS y LEFT JOIN estimated AS e ON (e.fit_id, e.series, e.year) = (y.fit_id, y.series, y.year)
