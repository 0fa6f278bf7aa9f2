WITH {{kept_draws}}, {{clean}},
daily AS (SELECT network, series, day, avg(value) AS truth FROM clean GROUP BY ALL),
vals AS (
  SELECT k.fit_id, k.network, l.series,
         DATE '2017-01-01' + CAST(split_part(k.idx, ',', 1) AS INTEGER) - 1 AS day, k.value
  FROM kept AS k JOIN series_levels AS l ON l.code = CAST(split_part(k.idx, ',', 2) AS INTEGER)
  WHERE k.param = 'y_pred'),
q AS (
  SELECT fit_id, network, series, day, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM vals GROUP BY ALL),
box AS (
  SELECT v.fit_id, v.network, v.series, v.day, q.q1, q.median, q.q3,
         min(v.value) FILTER (WHERE v.value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_low,
         max(v.value) FILTER (WHERE v.value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
         count(*) FILTER (WHERE NOT (v.value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))) AS n_outliers
  FROM vals AS v JOIN q USING (fit_id, network, series, day)
  GROUP BY v.fit_id, v.network, v.series, v.day, q.q1, q.median, q.q3)
SELECT b.fit_id, b.network, b.series, b.day, b.q1, b.median, b.q3, b.whisker_low, b.whisker_high,
       b.n_outliers, d.truth
FROM box AS b LEFT JOIN daily AS d ON d.network = b.network AND d.series = b.series AND d.day = b.day
