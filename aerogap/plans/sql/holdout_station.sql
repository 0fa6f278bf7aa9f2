WITH {{clean}}
SELECT network, 'stationpm25missing' AS scenario, series, station, day, count(value) AS n_obs,
       avg(value) AS truth
FROM clean WHERE series = 'pm25'
GROUP BY network, station, series, day HAVING count(value) = 24
QUALIFY row_number() OVER (PARTITION BY network
  ORDER BY md5('128|stationpm25missing|' || station || '|' || strftime(day, '%Y-%m-%d')),
           station, day) <= 50
