WITH per_chain AS (
  SELECT fit_id, chain, count(*) AS rows,
         count(*) - count(DISTINCT (iteration, param, idx)) AS repeated,
         count(*) FILTER (WHERE isnan(value)) AS nan_values,
         CAST(max(iteration) AS INTEGER) AS max_iteration,
         max(iteration) - count(DISTINCT iteration) AS missing_iterations,
         count(DISTINCT (param, idx)) AS params
  FROM posterior_draws GROUP BY fit_id, chain)
SELECT *, min(max_iteration) OVER (PARTITION BY fit_id) <> max(max_iteration) OVER (PARTITION BY fit_id)
          AS unequal
FROM per_chain
