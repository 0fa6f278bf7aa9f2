WITH {{clean}}
SELECT network, station, series, day, count(value) AS n_obs, count(value) = 24 AS complete
FROM clean GROUP BY network, station, series, day
