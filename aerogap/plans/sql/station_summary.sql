WITH {{clean}}
SELECT network, station, series, count(value) AS n_obs, CAST(24 * 2191 AS BIGINT) AS expected,
       avg(value) AS mean_value, 100.0 * (1 - count(value) / (24 * 2191.0)) AS pct_missing
FROM clean WHERE day BETWEEN DATE '2017-01-01' AND DATE '2022-12-31'
GROUP BY network, station, series
