-- First-day latent covariance of every imported fit: Sigma on 2017-01-01 times the six-term sum
-- of powers of phi_i * phi_j.
WITH {{kept_draws}},
{{fit_sigma}}
SELECT s.fit_id, s.i, s.j,
       s.value * (SELECT sum(pow(pi.v * pj.v, k)) FROM range(0, 6) AS t(k)) AS value
FROM sigma AS s
LEFT JOIN med AS pi ON pi.fit_id = s.fit_id AND pi.param = 'arcoef_phi' AND pi.idx = CAST(s.i AS VARCHAR)
LEFT JOIN med AS pj ON pj.fit_id = s.fit_id AND pj.param = 'arcoef_phi' AND pj.idx = CAST(s.j AS VARCHAR)
WHERE s.day = DATE '2017-01-01'
