-- Draws with an undefined prediction are left out.
WITH posterior_draws AS (SELECT * FROM saved_draws), {{kept_draws}}, {{clean}},
hidden AS ({{holdout_all}}),
daily AS (SELECT network, series, day, avg(value) AS y FROM clean GROUP BY network, series, day),
terms AS (
  SELECT fit_id, network, scenario, chain, iteration, param,
         CAST(split_part(idx, ',', 1) AS INT) AS i, TRY_CAST(split_part(idx, ',', 2) AS INT) AS j, value
  FROM kept),
days AS (
  SELECT DISTINCT k.fit_id, k.network, k.scenario, c.series, l.code, c.day, c.y, h.day IS NOT NULL AS hidden,
         date_diff('day', DATE '2017-01-01', c.day) + 1 AS t,
         2 * pi() * date_diff('day', DATE '1970-01-01', c.day) / 365.25 AS a
  FROM kept AS k JOIN daily AS c ON c.network = k.network
  JOIN series_levels AS l ON l.series = c.series
  LEFT JOIN hidden AS h ON (h.network, h.scenario, h.series, h.day) = (k.network, k.scenario, c.series, c.day)
    AND h.station IS NULL
  WHERE c.y > 0 AND c.day BETWEEN DATE '2017-01-01' AND DATE '2022-12-31'),
drawn AS (
  SELECT d.fit_id, d.network, d.scenario, d.series, d.day, d.hidden, d.y, g.value AS shape,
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
  JOIN terms AS g ON (g.fit_id, g.chain, g.iteration) = (s.fit_id, s.chain, s.iteration)
    AND g.param = 'alpha' AND g.i = d.code AND g.value > 0),
scored AS (
  SELECT *, shape * ln(shape / p) - lgamma(shape) + (shape - 1) * ln(y) - shape * y / p AS density
  FROM drawn WHERE isfinite(p)),
highest AS (
  SELECT *, max(density) OVER (PARTITION BY fit_id, series, day) AS top FROM scored),
per_day AS (
  SELECT fit_id, network, scenario, series, day, hidden, any_value(top) + ln(avg(exp(density - top))) AS l,
         var_samp(density) AS v
  FROM highest GROUP BY fit_id, network, scenario, series, day, hidden HAVING count(*) >= 2)
SELECT fit_id, network, scenario, series, count(*) FILTER (NOT hidden) AS n,
       sum(l) FILTER (NOT hidden) AS lppd, sum(v) FILTER (NOT hidden) AS p_waic,
       -2 * (sum(l) FILTER (NOT hidden) - sum(v) FILTER (NOT hidden)) AS waic,
       count(*) FILTER (NOT hidden AND v > 0.4) AS n_unreliable, count(*) FILTER (hidden) AS n_hidden,
       sum(l) FILTER (hidden) AS lpd_hidden
FROM per_day GROUP BY fit_id, network, scenario, series
