WITH {{clean}}, {{daily_frame}},
hidden AS (
  SELECT network, station, series, day, mean_value AS truth FROM station_daily
  WHERE series = 'pm25' AND n_obs = 24
  QUALIFY row_number() OVER (PARTITION BY network
    ORDER BY md5('128|stationpm25missing|' || station || '|' || strftime(day, '%Y-%m-%d')),
             station, day) <= 50),
train AS (
  SELECT d.network, d.station, d.series, d.day, d.mean_value FROM station_daily AS d
  WHERE d.series = 'pm25' AND d.mean_value IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM hidden AS h WHERE h.network = d.network
                    AND h.station = d.station AND h.day = d.day))
SELECT h.network, 'stationpm25missing' AS scenario, h.series, h.day, h.truth,
       (SELECT arg_max(t.mean_value, t.day) FROM train AS t
        WHERE t.network = h.network AND t.station = h.station AND t.series = h.series
          AND t.day < h.day) AS prediction,
       h.station
FROM hidden AS h
