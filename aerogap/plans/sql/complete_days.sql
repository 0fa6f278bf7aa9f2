WITH {{clean}},
stations AS (SELECT network, count(DISTINCT station) AS n_stations FROM clean GROUP BY network)
SELECT c.network, c.series, c.day, count(c.value) AS n_obs, avg(c.value) AS mean_value
FROM clean AS c JOIN stations AS s ON c.network = s.network
GROUP BY c.network, c.series, c.day, s.n_stations
HAVING count(c.value) = 24 * s.n_stations
