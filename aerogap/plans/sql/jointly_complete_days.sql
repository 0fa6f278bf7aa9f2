WITH {{clean}},
stations AS (SELECT network, count(DISTINCT station) AS n_stations FROM clean GROUP BY network),
complete AS (
  SELECT c.network, c.series, c.day
  FROM clean AS c JOIN stations AS s ON c.network = s.network
  GROUP BY c.network, c.series, c.day, s.n_stations
  HAVING count(c.value) = 24 * s.n_stations)
SELECT network, day FROM complete WHERE series IN ('pm25', 'pm10')
GROUP BY network, day HAVING count(DISTINCT series) = 2
