WITH {{clean}},
reporting AS (SELECT network, station, count(*) AS n_rows FROM clean GROUP BY network, station),
meta AS (
  SELECT upper(trim(station)) AS station, network FROM stations
  QUALIFY row_number() OVER (PARTITION BY upper(trim(station)) ORDER BY updated_at DESC) = 1)
SELECT r.station, 'no_metadata' AS side, r.network, r.n_rows
FROM reporting AS r WHERE r.station NOT IN (SELECT station FROM meta)
UNION ALL
SELECT m.station, 'no_readings' AS side, m.network, CAST(0 AS BIGINT) AS n_rows
FROM meta AS m WHERE m.station NOT IN (SELECT station FROM reporting)
