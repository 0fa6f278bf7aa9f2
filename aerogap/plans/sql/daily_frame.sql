stations AS (SELECT network, count(DISTINCT station) AS n_stations FROM clean GROUP BY network),
daily AS (
  SELECT network, series, day, count(value) AS n_obs, avg(value) AS mean_value
  FROM clean GROUP BY network, series, day),
complete AS (
  SELECT d.* FROM daily AS d JOIN stations AS s ON d.network = s.network
  WHERE d.n_obs = 24 * s.n_stations),
station_daily AS (
  SELECT network, station, series, day, count(value) AS n_obs, avg(value) AS mean_value
  FROM clean GROUP BY network, station, series, day)
