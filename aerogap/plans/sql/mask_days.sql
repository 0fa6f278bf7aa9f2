WITH {{clean}},
stations AS (SELECT network, count(DISTINCT station) AS n_stations FROM clean GROUP BY network),
complete AS (
  SELECT c.network, c.series, c.day
  FROM clean AS c JOIN stations AS s ON c.network = s.network
  GROUP BY c.network, c.series, c.day, s.n_stations
  HAVING count(c.value) = 24 * s.n_stations),
hidden AS (
  SELECT network, series, day FROM complete WHERE series = 'pm25'
  QUALIFY row_number() OVER (PARTITION BY network
    ORDER BY md5('128|pm25missing|' || strftime(day, '%Y-%m-%d')), day) <= 50)
SELECT 'pm25missing' AS scenario, c.network, c.station, c.series, c.ts, c.value
FROM clean AS c ANTI JOIN hidden AS h ON c.network = h.network AND c.series = h.series AND c.day = h.day
