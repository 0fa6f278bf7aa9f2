WITH {{kept_draws}},
pos AS (
  SELECT *, row_number() OVER (PARTITION BY fit_id, param, idx, chain ORDER BY iteration) AS p,
         count(*) OVER (PARTITION BY fit_id, param, idx, chain) AS k
  FROM kept),
sized AS (SELECT *, floor(min(k) OVER (PARTITION BY fit_id, param, idx) / 2) AS n FROM pos),
seq AS (
  SELECT fit_id, param, idx, chain, n, value,
         CASE WHEN p <= n THEN 1 ELSE 2 END AS half,
         CASE WHEN p <= n THEN p ELSE p - (k - n) END AS t
  FROM sized WHERE p <= n OR p > k - n OR n = 0),
seq_stats AS (
  SELECT fit_id, param, idx, chain, half, any_value(n) AS n, avg(value) AS mu, var_samp(value) AS v
  FROM seq GROUP BY ALL),
par AS (
  SELECT fit_id, param, idx, any_value(n) AS n, count(*) AS m, avg(v) AS W,
         CASE WHEN any_value(n) >= 2 THEN (any_value(n) - 1) / any_value(n) * avg(v) + var_samp(mu) END AS var_plus
  FROM seq_stats GROUP BY fit_id, param, idx),
vario AS (
  SELECT a.fit_id, a.param, a.idx, b.t - a.t AS lag,
         avg(power(b.value - a.value, 2)) AS msd
  FROM seq AS a JOIN seq AS b ON a.fit_id = b.fit_id AND a.param = b.param AND a.idx = b.idx
       AND a.chain = b.chain AND a.half = b.half AND b.t - a.t BETWEEN 1 AND 100
  GROUP BY a.fit_id, a.param, a.idx, a.chain, a.half, b.t - a.t),
rho AS (
  SELECT v.fit_id, v.param, v.idx, v.lag, 1 - avg(v.msd) / (2 * p.var_plus) AS r
  FROM vario AS v JOIN par AS p USING (fit_id, param, idx)
  GROUP BY v.fit_id, v.param, v.idx, v.lag, p.var_plus),
first_neg AS (
  SELECT fit_id, param, idx, min(lag) FILTER (WHERE r < 0) AS stop FROM rho GROUP BY ALL),
rho_sum AS (
  SELECT r.fit_id, r.param, r.idx, sum(r.r) FILTER (WHERE f.stop IS NULL OR r.lag < f.stop) AS s
  FROM rho AS r JOIN first_neg AS f USING (fit_id, param, idx) GROUP BY ALL)
SELECT p.fit_id, p.param, p.idx, CAST(p.n AS BIGINT) AS n, sqrt(p.var_plus / p.W) AS rhat,
       CASE WHEN p.n >= 2 THEN p.m * p.n / (1 + 2 * coalesce(s.s, 0)) END AS ess, sqrt(p.var_plus / p.W) > 1.05 AS flagged
FROM par AS p LEFT JOIN rho_sum AS s USING (fit_id, param, idx)
