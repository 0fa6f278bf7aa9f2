SELECT r.reading_id, r.pollutant, lower(trim(r.pollutant)) AS series, l.code
FROM readings AS r LEFT JOIN series_levels AS l ON l.series = lower(trim(r.pollutant))
