WITH {{clean}},
summary AS (
  SELECT network, station, series, avg(value) AS mean_value,
         100.0 * (1 - count(value) / (24 * 2191.0)) AS pct_missing
  FROM clean WHERE day BETWEEN DATE '2017-01-01' AND DATE '2022-12-31'
  GROUP BY network, station, series)
SELECT network, series, count(*) AS n_stations, avg(mean_value) AS mean_of_means,
       min(mean_value) AS min_mean, max(mean_value) AS max_mean,
       min(pct_missing) AS min_pct_missing, max(pct_missing) AS max_pct_missing
FROM summary GROUP BY network, series
