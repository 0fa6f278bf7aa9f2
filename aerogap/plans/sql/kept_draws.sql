unique_draws AS (SELECT DISTINCT ON (fit_id, chain, iteration, param, idx) * FROM posterior_draws),
fit_length AS (
  SELECT fit_id, min(last_iteration) AS L
  FROM (SELECT fit_id, chain, max(iteration) AS last_iteration FROM unique_draws GROUP BY ALL)
  GROUP BY fit_id),
kept AS (
  SELECT d.fit_id, d.network, d.scenario, d.chain, d.iteration, d.param, d.idx, d.value
  FROM unique_draws AS d JOIN fit_length AS f ON d.fit_id = f.fit_id
  WHERE d.iteration > floor(f.L / 2) AND d.iteration <= f.L AND CAST(d.value AS VARCHAR) <> 'nan')
