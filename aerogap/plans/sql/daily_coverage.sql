WITH {{clean}}
SELECT network, series, day, count(value) AS n_obs, avg(value) AS mean_value
FROM clean GROUP BY network, series, day
