-- Observed daily means of the study period with series codes and calendar features.
WITH {{clean}},
daily AS (SELECT network, series, day, avg(value) AS y
          FROM clean GROUP BY network, series, day),
framed AS (
  SELECT d.network, d.series, CAST(s.code AS INTEGER) AS series_code, d.day, d.y,
         CAST(date_diff('day', DATE '2017-01-01', d.day) + 1 AS INTEGER) AS day_index,
         CAST(isodow(d.day) AS INTEGER) AS dow,
         2 * pi() * date_diff('day', DATE '1970-01-01', d.day) / 365.25 AS a
  FROM daily AS d LEFT JOIN series_levels AS s ON d.series = s.series
  WHERE d.y IS NOT NULL AND d.day BETWEEN DATE '2017-01-01' AND DATE '2022-12-31')
SELECT network, series, series_code, day, y, day_index, dow,
       cos(a) AS cos12, cos(2 * a) AS cos6, sin(a) AS sin12, sin(2 * a) AS sin6,
       (day_index - 1096) / 2091.5 AS trend
FROM framed
