-- Model-frame rows per network that break the model's input bounds.
WITH {{clean}},
daily AS (SELECT network, series, day, avg(value) AS y
          FROM clean GROUP BY network, series, day),
frame AS (
  SELECT d.network, s.code AS series_code, d.y,
         date_diff('day', DATE '2017-01-01', d.day) + 1 AS day_index,
         isodow(d.day) AS dow
  FROM daily AS d LEFT JOIN series_levels AS s ON d.series = s.series
  WHERE d.y IS NOT NULL AND d.day BETWEEN DATE '2017-01-01' AND DATE '2022-12-31')
SELECT network, count(*) AS n_rows,
       count(*) FILTER (WHERE day_index NOT BETWEEN 1 AND 2191) AS bad_index,
       count(*) FILTER (WHERE series_code IS NULL OR series_code NOT BETWEEN 1 AND 4) AS bad_code,
       count(*) FILTER (WHERE dow NOT BETWEEN 1 AND 7) AS bad_dow,
       count(*) FILTER (WHERE y <= 0) AS nonpositive_y,
       4 - count(DISTINCT series_code) AS missing_series
FROM frame GROUP BY network
