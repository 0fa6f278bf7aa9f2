WITH {{clean}},
stations AS (SELECT network, count(DISTINCT station) AS n_stations FROM clean GROUP BY network),
complete AS (
  SELECT c.network, c.series, c.day, count(c.value) AS n_obs, avg(c.value) AS mean_value
  FROM clean AS c JOIN stations AS s ON c.network = s.network
  GROUP BY c.network, c.series, c.day, s.n_stations
  HAVING count(c.value) = 24 * s.n_stations),
days AS (
  SELECT network, day FROM complete WHERE series IN ('pm25', 'pm10')
  GROUP BY network, day HAVING count(*) = 2
  QUALIFY row_number() OVER (PARTITION BY network
    ORDER BY md5('128|pm25pm10missing|' || strftime(day, '%Y-%m-%d')), day) <= 50)
SELECT c.network, 'pm25pm10missing' AS scenario, c.series, CAST(NULL AS VARCHAR) AS station, c.day,
       c.n_obs, c.mean_value AS truth
FROM complete AS c JOIN days AS d ON c.network = d.network AND c.day = d.day
WHERE c.series IN ('pm25', 'pm10')
