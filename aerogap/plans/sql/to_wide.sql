WITH {{clean}},
stations AS (SELECT network, count(DISTINCT station) AS n_stations FROM clean GROUP BY network),
complete AS (
  SELECT c.network, c.series, c.day, count(c.value) AS n_obs, avg(c.value) AS mean_value
  FROM clean AS c JOIN stations AS s ON c.network = s.network
  GROUP BY c.network, c.series, c.day, s.n_stations
  HAVING count(c.value) = 24 * s.n_stations)
SELECT network, day, max(n_obs) AS n_obs,
       max(CASE WHEN series = 'pm25' THEN mean_value END) AS pm25,
       max(CASE WHEN series = 'pm10' THEN mean_value END) AS pm10,
       max(CASE WHEN series = 'no2' THEN mean_value END) AS no2,
       max(CASE WHEN series = 'o3' THEN mean_value END) AS o3
FROM complete GROUP BY network, day
