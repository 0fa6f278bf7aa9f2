WITH {{clean}}
SELECT network, station, series, day, count(value) AS n_obs, sum(value) AS sum_value,
       avg(value) AS mean_value
FROM clean GROUP BY network, station, series, day
