WITH {{clean}},
spans AS (
  SELECT network, station, series, datediff('day', min(day), max(day)) + 1 AS days
  FROM clean GROUP BY network, station, series),
present AS (
  SELECT network, station, series, hour(ts) AS hour, count(value) AS n
  FROM clean GROUP BY network, station, series, hour(ts)),
grid AS (
  SELECT s.network, s.station, s.series, h.hour, s.days, coalesce(p.n, 0) AS n
  FROM spans AS s CROSS JOIN range(24) AS h(hour)
  LEFT JOIN present AS p ON p.network = s.network AND p.station = s.station
       AND p.series = s.series AND p.hour = h.hour)
SELECT network, series, CAST(hour AS INTEGER) AS hour, CAST(sum(days) AS BIGINT) AS expected,
       CAST(sum(days - n) AS BIGINT) AS missing, 100.0 * sum(days - n) / sum(days) AS pct_missing
FROM grid GROUP BY network, series, hour
