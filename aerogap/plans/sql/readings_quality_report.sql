WITH {{clean}},
flags AS (
  SELECT network, reading_id,
         date IS NULL OR NOT regexp_full_match(date, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
           OR try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NULL AS bad_time,
         lower(trim(pollutant)) IN ('pm25', 'pm10', 'no2', 'o3') AS known,
         pollutant, value
  FROM readings),
valid_ids AS (
  SELECT network, count(DISTINCT reading_id) AS n FROM flags WHERE NOT bad_time AND known GROUP BY network),
kept AS (SELECT network, count(*) AS n FROM clean GROUP BY network)
SELECT f.network, count(*) AS rows, count(*) - count(DISTINCT f.reading_id) AS redelivered,
       count(*) FILTER (WHERE bad_time) AS bad_time,
       count(*) FILTER (WHERE NOT known) AS other_pollutant,
       count(*) FILTER (WHERE known AND pollutant <> lower(trim(pollutant))) AS relabelled,
       count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) FILTER (WHERE isnan(value)) AS nan_value,
       count(*) FILTER (WHERE value <= 0) AS nonpositive,
       any_value(coalesce(v.n, 0) - coalesce(k.n, 0)) AS superseded
FROM flags AS f LEFT JOIN valid_ids AS v ON v.network = f.network
LEFT JOIN kept AS k ON k.network = f.network
GROUP BY f.network
