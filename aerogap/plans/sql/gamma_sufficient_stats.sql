WITH {{clean}}
SELECT network, station, series, day, count(*) AS n, sum(value) AS sum_y, sum(ln(value)) AS sum_log_y
FROM clean WHERE value > 0 GROUP BY network, station, series, day
