-- Latent innovation covariance Sigma[t] = diag(tau) L[t] L[t]' diag(tau) of every imported fit
-- and day, from the fit's median parameters. Rows 1-3 of L[t] are L_save (zero-padded), row 4
-- is miu_cov plus the day's harmonics times betas_cov; absent parameter groups count as zero.
med AS (SELECT fit_id, param, idx, median(value) AS v FROM kept GROUP BY ALL),
fits AS (SELECT DISTINCT fit_id FROM kept),
days AS (SELECT CAST(d AS DATE) AS day,
                2 * pi() * date_diff('day', DATE '1970-01-01', CAST(d AS DATE)) / 365.25 AS a
         FROM generate_series(DATE '2017-01-01', DATE '2022-12-31', INTERVAL 1 DAY) AS t(d)),
grid AS (SELECT CAST(i AS INTEGER) AS i FROM range(1, 5) AS t(i)),
lmat AS (
  SELECT f.fit_id, d.day, r.i, c.i AS m,
         CASE WHEN r.i <= 3 THEN CASE WHEN c.i <= 3 THEN coalesce(ls.v, 0) ELSE 0 END
              ELSE coalesce(mc.v, 0) + cos(d.a) * coalesce(b1.v, 0) + cos(2 * d.a) * coalesce(b2.v, 0)
                   + sin(d.a) * coalesce(b3.v, 0) + sin(2 * d.a) * coalesce(b4.v, 0) END AS v
  FROM fits AS f CROSS JOIN days AS d CROSS JOIN grid AS r CROSS JOIN grid AS c
  LEFT JOIN med AS ls ON ls.fit_id = f.fit_id AND ls.param = 'L_save' AND ls.idx = r.i || ',' || c.i
  LEFT JOIN med AS mc ON mc.fit_id = f.fit_id AND mc.param = 'miu_cov' AND mc.idx = CAST(c.i AS VARCHAR)
  LEFT JOIN med AS b1 ON b1.fit_id = f.fit_id AND b1.param = 'betas_cov' AND b1.idx = c.i || ',1'
  LEFT JOIN med AS b2 ON b2.fit_id = f.fit_id AND b2.param = 'betas_cov' AND b2.idx = c.i || ',2'
  LEFT JOIN med AS b3 ON b3.fit_id = f.fit_id AND b3.param = 'betas_cov' AND b3.idx = c.i || ',3'
  LEFT JOIN med AS b4 ON b4.fit_id = f.fit_id AND b4.param = 'betas_cov' AND b4.idx = c.i || ',4'),
sigma AS (
  SELECT p.fit_id, p.day, p.i, q.i AS j, ti.v * tj.v * sum(p.v * q.v) AS value
  FROM lmat AS p JOIN lmat AS q ON p.fit_id = q.fit_id AND p.day = q.day AND p.m = q.m
  LEFT JOIN med AS ti ON ti.fit_id = p.fit_id AND ti.param = 'tau' AND ti.idx = CAST(p.i AS VARCHAR)
  LEFT JOIN med AS tj ON tj.fit_id = p.fit_id AND tj.param = 'tau' AND tj.idx = CAST(q.i AS VARCHAR)
  GROUP BY p.fit_id, p.day, p.i, q.i, ti.v, tj.v)
