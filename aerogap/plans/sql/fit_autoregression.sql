WITH {{clean}},
daily AS (
  SELECT network, series, day, avg(value) AS y FROM clean
  WHERE day BETWEEN DATE '2017-01-01' AND DATE '2022-12-31' GROUP BY ALL HAVING avg(value) > 0),
r AS (SELECT network, series, day, ln(y) - avg(ln(y)) OVER (PARTITION BY network, series) AS r FROM daily),
pairs AS (
  SELECT a.network, a.series, a.r, b.r AS r_prev FROM r AS a JOIN r AS b
  ON a.network = b.network AND a.series = b.series AND b.day = a.day - 1),
est AS (
  SELECT network, series, count(*) AS n_pairs,
         least(greatest(sum(r * r_prev) / sum(r_prev * r_prev), 0), 0.999) AS phi
  FROM pairs GROUP BY network, series HAVING count(*) >= 2)
SELECT e.network, e.series, e.n_pairs, e.phi, sqrt(avg(power(p.r - e.phi * p.r_prev, 2))) AS sigma
FROM est AS e JOIN pairs AS p ON p.network = e.network AND p.series = e.series
GROUP BY e.network, e.series, e.n_pairs, e.phi
