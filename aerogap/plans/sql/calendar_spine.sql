-- Every day of 2017-01-01..2022-12-31 for every network of the feed and every modelled series.
WITH networks AS (SELECT DISTINCT trim(network) AS network FROM readings),
days AS (SELECT CAST(d AS DATE) AS day
         FROM generate_series(DATE '2017-01-01', DATE '2022-12-31', INTERVAL 1 DAY) AS t(d))
SELECT n.network, s.series, d.day
FROM networks AS n CROSS JOIN series_levels AS s CROSS JOIN days AS d
