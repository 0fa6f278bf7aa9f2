-- Pooled daily means on the full calendar of every network with clean rows: gaps are null.
WITH {{clean}},
daily AS (SELECT network, series, day, avg(value) AS mean_value
          FROM clean GROUP BY network, series, day),
days AS (SELECT CAST(d AS DATE) AS day
         FROM generate_series(DATE '2017-01-01', DATE '2022-12-31', INTERVAL 1 DAY) AS t(d)),
spine AS (SELECT n.network, s.series, d.day
          FROM (SELECT DISTINCT network FROM daily) AS n
          CROSS JOIN series_levels AS s CROSS JOIN days AS d)
SELECT sp.network, sp.series, sp.day, dl.mean_value
FROM spine AS sp LEFT JOIN daily AS dl
  ON sp.network = dl.network AND sp.series = dl.series AND sp.day = dl.day
