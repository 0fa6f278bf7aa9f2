WITH {{kept_draws}}
SELECT fit_id, param, idx, count(*) AS n, avg(value) AS mean,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.025) AS q025,
       quantile_cont(value, 0.975) AS q975
FROM kept GROUP BY fit_id, param, idx
