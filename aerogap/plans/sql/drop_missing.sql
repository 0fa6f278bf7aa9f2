-- Days of the aligned calendar that have a pooled daily mean.
WITH {{clean}}
SELECT network, series, day, mean_value
FROM (SELECT network, series, day, avg(value) AS mean_value
      FROM clean GROUP BY network, series, day)
WHERE mean_value IS NOT NULL AND day BETWEEN DATE '2017-01-01' AND DATE '2022-12-31'
