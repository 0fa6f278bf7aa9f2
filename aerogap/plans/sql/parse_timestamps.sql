SELECT reading_id, network, station, pollutant, date,
       CASE WHEN date IS NULL THEN 'null' ELSE 'unparseable' END AS reason
FROM readings
WHERE date IS NULL
   OR NOT regexp_full_match(date, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
   OR try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NULL
