-- Correlation between series implied by each imported fit's covariance on each day; null where a
-- variance is zero.
WITH {{kept_draws}},
{{fit_sigma}}
SELECT s.fit_id, s.day, s.i, s.j,
       CASE WHEN sqrt(a.value * b.value) <> 0 THEN s.value / sqrt(a.value * b.value) END AS corr
FROM sigma AS s
JOIN sigma AS a ON a.fit_id = s.fit_id AND a.day = s.day AND a.i = s.i AND a.j = s.i
JOIN sigma AS b ON b.fit_id = s.fit_id AND b.day = s.day AND b.i = s.j AND b.j = s.j
WHERE s.i < s.j
