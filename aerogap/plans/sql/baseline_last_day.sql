WITH {{clean}}, {{daily_frame}},
hidden AS (
  SELECT network, series, day, mean_value AS truth FROM complete WHERE series = 'pm25'
  QUALIFY row_number() OVER (PARTITION BY network
    ORDER BY md5('128|pm25missing|' || strftime(day, '%Y-%m-%d')), day) <= 50),
train AS (
  SELECT d.network, d.series, d.day, d.mean_value FROM daily AS d
  WHERE d.series = 'pm25' AND d.mean_value IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM hidden AS h WHERE h.network = d.network AND h.day = d.day))
SELECT h.network, 'pm25missing' AS scenario, h.series, h.day, h.truth,
       (SELECT arg_max(t.mean_value, t.day) FROM train AS t
        WHERE t.network = h.network AND t.series = h.series AND t.day < h.day ) AS prediction
FROM hidden AS h
