WITH {{clean}}
SELECT network, series, day, avg(value) AS mean_value
FROM clean GROUP BY network, series, day
