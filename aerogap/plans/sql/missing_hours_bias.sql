WITH {{clean}},
seen AS (SELECT *, hour(ts) AS h FROM clean WHERE value IS NOT NULL),
norms AS (SELECT network, series, station, h, avg(value) AS norm FROM seen GROUP BY ALL),
slots AS (SELECT network, series, count(*) AS slots, avg(norm) AS mean_norm FROM norms GROUP BY ALL),
present AS (
  SELECT s.network, s.series, s.day, count(*) AS slots, avg(n.norm) AS mean_norm
  FROM (SELECT DISTINCT network, series, station, day, h FROM seen) AS s
  JOIN norms AS n USING (network, series, station, h) GROUP BY ALL),
daily AS (SELECT network, series, day, count(*) AS n_obs, avg(value) AS mean_value FROM seen GROUP BY ALL)
SELECT d.network, d.series, d.day, d.n_obs, a.slots - p.slots AS n_missing, d.mean_value,
       CASE WHEN a.slots = p.slots THEN 0 ELSE p.mean_norm - a.mean_norm END AS shift,
       d.mean_value - CASE WHEN a.slots = p.slots THEN 0 ELSE p.mean_norm - a.mean_norm END AS adjusted_mean
FROM daily AS d JOIN present AS p USING (network, series, day) JOIN slots AS a USING (network, series)
