-- Clean hourly panel: labels trimmed and lower-cased (four modelled series),
-- stations trimmed and upper-cased, hour text parsed strictly, NaN as null,
-- and the latest arrival per network, station, series and hour.
clean AS (
  SELECT network, station, series, ts, CAST(ts AS DATE) AS day, value, reading_id, loaded_at
  FROM (
    SELECT reading_id, network, upper(trim(station)) AS station,
           lower(trim(pollutant)) AS series,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           loaded_at
    FROM readings
  ) AS parsed
  WHERE ts IS NOT NULL AND series IN ('pm25', 'pm10', 'no2', 'o3')
  QUALIFY row_number() OVER (PARTITION BY network, station, series, ts
                             ORDER BY loaded_at DESC, reading_id DESC) = 1
)
