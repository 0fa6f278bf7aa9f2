WITH rows AS (
  SELECT DISTINCT reading_id, network, upper(trim(station)) AS station,
         lower(trim(pollutant)) AS series,
         try_strptime(date, '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM readings
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND lower(trim(pollutant)) IN ('pm25', 'pm10', 'no2', 'o3')),
paired AS (
  SELECT network, station, series, ts,
         lag(reading_id) OVER w AS old_reading_id, reading_id AS new_reading_id,
         lag(value) OVER w AS old_value, value AS new_value,
         lag(loaded_at) OVER w AS old_loaded_at, loaded_at AS new_loaded_at
  FROM rows WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY network, station, series, ts ORDER BY loaded_at, reading_id))
SELECT *, old_value IS DISTINCT FROM new_value AS changed FROM paired WHERE old_reading_id IS NOT NULL
