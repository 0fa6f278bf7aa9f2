WITH {{clean}}, {{daily_frame}},
grid AS (
  SELECT series || 'missing' AS scenario, 'single' AS level, series AS a, CAST(NULL AS VARCHAR) AS b
  FROM series_levels
  UNION ALL
  SELECT x.series || y.series || 'missing', 'pair', x.series, y.series
  FROM series_levels AS x JOIN series_levels AS y ON x.code < y.code
  UNION ALL
  SELECT 'station' || series || 'missing', 'station', series, NULL FROM series_levels),
net_days AS (
  SELECT g.scenario, g.a, g.b, c.network, c.day
  FROM grid AS g JOIN complete AS c ON c.series IN (g.a, g.b)
  WHERE g.level <> 'station'
  GROUP BY g.scenario, g.a, g.b, c.network, c.day
  HAVING count(*) = CASE WHEN g.b IS NULL THEN 1 ELSE 2 END
  QUALIFY row_number() OVER (PARTITION BY g.scenario, c.network
    ORDER BY md5('128|' || g.scenario || '|' || strftime(c.day, '%Y-%m-%d')), c.day) <= 50),
net_hidden AS (
  SELECT d.scenario, d.network, c.series, d.day, c.mean_value AS truth
  FROM net_days AS d JOIN complete AS c ON c.network = d.network AND c.day = d.day
       AND c.series IN (d.a, d.b)),
st_hidden AS (
  SELECT g.scenario, c.network, c.station, c.series, c.day, c.mean_value AS truth
  FROM grid AS g JOIN station_daily AS c ON c.series = g.a AND c.n_obs = 24
  WHERE g.level = 'station'
  QUALIFY row_number() OVER (PARTITION BY g.scenario, c.network
    ORDER BY md5('128|' || g.scenario || '|' || c.station || '|' || strftime(c.day, '%Y-%m-%d')),
             c.station, c.day) <= 50),
net_train AS (
  SELECT m.scenario, d.network, d.series, d.day, d.mean_value
  FROM (SELECT DISTINCT scenario, network, series FROM net_hidden) AS m
  JOIN daily AS d ON d.network = m.network AND d.series = m.series
  WHERE d.mean_value IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM net_hidden AS h WHERE h.scenario = m.scenario
                    AND h.network = d.network AND h.series = d.series AND h.day = d.day)),
st_train AS (
  SELECT m.scenario, d.network, d.station, d.series, d.day, d.mean_value
  FROM (SELECT DISTINCT scenario, network, station, series FROM st_hidden) AS m
  JOIN station_daily AS d ON d.network = m.network AND d.station = m.station AND d.series = m.series
  WHERE d.mean_value IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM st_hidden AS h WHERE h.scenario = m.scenario
                    AND h.network = d.network AND h.station = d.station AND h.series = d.series
                    AND h.day = d.day)),
preds AS (
  SELECT h.network, h.scenario, h.series, h.truth,
         (SELECT arg_max(t.mean_value, t.day) FROM net_train AS t WHERE t.scenario = h.scenario
            AND t.network = h.network AND t.series = h.series AND t.day < h.day) AS last_day,
         (SELECT arg_max(t.mean_value, t.day) FROM net_train AS t WHERE t.scenario = h.scenario
            AND t.network = h.network AND t.series = h.series AND t.day < h.day
            AND isodow(t.day) = isodow(h.day)) AS same_weekday
  FROM net_hidden AS h
  UNION ALL
  SELECT h.network, h.scenario, h.series, h.truth,
         (SELECT arg_max(t.mean_value, t.day) FROM st_train AS t WHERE t.scenario = h.scenario
            AND t.network = h.network AND t.station = h.station AND t.series = h.series
            AND t.day < h.day),
         (SELECT arg_max(t.mean_value, t.day) FROM st_train AS t WHERE t.scenario = h.scenario
            AND t.network = h.network AND t.station = h.station AND t.series = h.series
            AND t.day < h.day AND isodow(t.day) = isodow(h.day))
  FROM st_hidden AS h),
long AS (
  SELECT network, scenario, series, 'last_day' AS method, last_day - truth AS e FROM preds
  UNION ALL
  SELECT network, scenario, series, 'same_weekday', same_weekday - truth FROM preds)
SELECT network, scenario, series, method, count(e) AS n, avg(e) AS bias, sqrt(avg(e * e)) AS rmse
FROM long GROUP BY network, scenario, series, method
