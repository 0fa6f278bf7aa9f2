WITH {{clean}}
SELECT network, station, series, day, count(value) AS n_obs, avg(value) AS mean_value
FROM clean GROUP BY network, station, series, day HAVING count(value) = 24
