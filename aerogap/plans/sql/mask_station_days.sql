WITH {{clean}},
hidden AS (
  SELECT network, station, series, day FROM clean WHERE series = 'pm25'
  GROUP BY network, station, series, day HAVING count(value) = 24
  QUALIFY row_number() OVER (PARTITION BY network
    ORDER BY md5('128|stationpm25missing|' || station || '|' || strftime(day, '%Y-%m-%d')),
             station, day) <= 50)
SELECT 'stationpm25missing' AS scenario, c.network, c.station, c.series, c.ts, c.value
FROM clean AS c ANTI JOIN hidden AS h ON c.network = h.network AND c.station = h.station
     AND c.series = h.series AND c.day = h.day
