WITH posterior_draws AS (SELECT * FROM saved_draws), {{kept_draws}},
hidden AS ({{holdout_all}}),
benchmark AS ({{baseline_benchmark_all_scenarios}}),
terms AS (
  SELECT fit_id, network, scenario, chain, iteration, param,
         CAST(split_part(idx, ',', 1) AS INT) AS i, TRY_CAST(split_part(idx, ',', 2) AS INT) AS j, value
  FROM kept),
days AS (
  SELECT DISTINCT k.fit_id, h.network, h.scenario, h.series, l.code, h.day, h.truth,
         date_diff('day', DATE '2017-01-01', h.day) + 1 AS t,
         2 * pi() * date_diff('day', DATE '1970-01-01', h.day) / 365.25 AS a
  FROM hidden AS h JOIN kept AS k ON k.network = h.network AND k.scenario = h.scenario
  JOIN series_levels AS l ON l.series = h.series
  WHERE h.station IS NULL),
drawn AS (
  SELECT d.fit_id, d.network, d.scenario, d.series, d.day, d.truth,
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
    AND b4.param = 'betas' AND b4.i = d.code AND b4.j = 4),
daily AS (
  SELECT fit_id, network, scenario, series, avg(p) - any_value(truth) AS e,
         sum((p - truth) * (p - truth)) AS sq, count(*) AS k
  FROM drawn GROUP BY fit_id, network, scenario, series, day),
scored AS (
  SELECT fit_id, network, scenario, series, count(*) AS n, avg(e) AS bias, sqrt(avg(e * e)) AS rmse,
         sqrt(sum(sq) / sum(k)) AS rmse_draws
  FROM daily GROUP BY ALL)
SELECT s.*, x.bias AS last_day_bias, x.rmse AS last_day_rmse, y.bias AS same_weekday_bias,
       y.rmse AS same_weekday_rmse
FROM scored AS s
LEFT JOIN benchmark AS x ON (x.network, x.scenario, x.series) = (s.network, s.scenario, s.series)
  AND x.method = 'last_day'
LEFT JOIN benchmark AS y ON (y.network, y.scenario, y.series) = (s.network, s.scenario, s.series)
  AND y.method = 'same_weekday'
