WITH {{clean}},
spans AS (SELECT network, station, series, min(ts) AS first_ts, max(ts) AS last_ts
          FROM clean GROUP BY network, station, series),
grid AS (
  SELECT s.network, s.station, s.series, g.ts
  FROM spans AS s, LATERAL (SELECT unnest(generate_series(s.first_ts, s.last_ts, INTERVAL 1 HOUR)) AS ts) AS g),
flagged AS (
  SELECT g.network, g.station, g.series, g.ts, c.value IS NULL AS missing
  FROM grid AS g LEFT JOIN clean AS c ON c.network = g.network AND c.station = g.station
       AND c.series = g.series AND c.ts = g.ts),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY network, station, series ORDER BY ts)
          - row_number() OVER (PARTITION BY network, station, series, missing ORDER BY ts) AS grp
  FROM flagged)
SELECT network, station, series, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hours
FROM numbered WHERE missing GROUP BY network, station, series, grp
