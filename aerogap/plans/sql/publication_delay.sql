WITH parsed AS (
  SELECT reading_id, network, upper(trim(station)) AS station, lower(trim(pollutant)) AS series,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         epoch_us(loaded_at) AS arrived
  FROM readings),
waits AS (SELECT unnest([0, 1, 2, 7, 30, 60, 1000000]) AS wait),
known AS (
  SELECT w.wait, p.network, p.series, CAST(p.ts AS DATE) AS day, p.value
  FROM parsed AS p JOIN waits AS w
    ON p.arrived <= epoch_us(CAST(CAST(p.ts AS DATE) AS TIMESTAMP)) + (w.wait + 1) * 86400000000
  WHERE p.series IN ('pm25', 'pm10', 'no2', 'o3')
  QUALIFY row_number() OVER (PARTITION BY w.wait, p.network, p.station, p.series, p.ts
                             ORDER BY p.arrived DESC, p.reading_id DESC) = 1),
means AS (SELECT wait, network, series, day, avg(value) AS m FROM known GROUP BY ALL),
compared AS (
  SELECT f.network, f.series, w.wait, p.m,
         CASE WHEN abs(p.m - f.m) <= 0.000001 THEN 0 ELSE abs(p.m - f.m) END AS change
  FROM means AS f JOIN waits AS w ON w.wait < 1000000
  LEFT JOIN means AS p ON (p.network, p.series, p.day, p.wait) = (f.network, f.series, f.day, w.wait)
  WHERE f.wait = 1000000 AND f.m IS NOT NULL)
SELECT network, series, wait, count(*) AS n_days, count(*) FILTER (m IS NULL) AS n_unpublished,
       count(*) FILTER (change > 0) AS n_changed, avg(change) AS mean_change, max(change) AS max_change
FROM compared GROUP BY network, series, wait
