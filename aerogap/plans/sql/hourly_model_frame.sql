WITH {{clean}}
SELECT c.network, c.station, c.series, l.code AS series_code, c.ts, c.day,
       CAST(hour(c.ts) AS INTEGER) AS hour,
       CASE WHEN c.ts < TIMESTAMP '2020-01-01 00:00:00' THEN 1 ELSE 2 END AS period,
       c.value AS y,
       CAST(datediff('day', DATE '2017-01-01', c.day) + 1 AS INTEGER) AS day_index,
       CAST(isodow(c.day) AS INTEGER) AS dow,
       cos(2 * pi() * datediff('day', DATE '1970-01-01', c.day) / 365.25) AS cos12,
       cos(4 * pi() * datediff('day', DATE '1970-01-01', c.day) / 365.25) AS cos6,
       sin(2 * pi() * datediff('day', DATE '1970-01-01', c.day) / 365.25) AS sin12,
       sin(4 * pi() * datediff('day', DATE '1970-01-01', c.day) / 365.25) AS sin6,
       (datediff('day', DATE '2017-01-01', c.day) + 1 - 1096) / 2091.5 AS trend
FROM clean AS c LEFT JOIN series_levels AS l ON l.series = c.series
WHERE c.value IS NOT NULL AND c.day BETWEEN DATE '2017-01-01' AND DATE '2022-12-31'
