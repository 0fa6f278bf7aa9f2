WITH {{clean}}
SELECT network, count(DISTINCT station) AS n_stations, count(DISTINCT series) AS n_series,
       count(*) AS n_rows, count(value) AS n_values, min(day) AS first_day, max(day) AS last_day,
       CAST(datediff('day', min(day), max(day)) + 1 AS INTEGER) AS n_days
FROM clean GROUP BY network
