WITH {{clean}},
z AS (SELECT network, series, station, day, hour(ts) AS hour, ln(value) AS z FROM clean WHERE value > 0),
g AS (SELECT network, series, avg(z) AS g, count(*) AS n FROM z GROUP BY ALL),
z1 AS (SELECT z.*, g.g FROM z JOIN g USING (network, series)),
h AS (SELECT network, series, hour, avg(z - g) AS h FROM z1 GROUP BY ALL),
z2 AS (SELECT z1.*, h.h FROM z1 JOIN h USING (network, series, hour)),
q AS (SELECT network, series, station, avg(z - g - h) AS q FROM z2 GROUP BY ALL),
z3 AS (SELECT z2.*, q.q FROM z2 JOIN q USING (network, series, station)),
e AS (SELECT network, series, day, avg(z - g - h - q) AS e FROM z3 GROUP BY ALL),
z4 AS (SELECT z3.*, e.e FROM z3 JOIN e USING (network, series, day)),
c AS (SELECT network, series, station, day, avg(z - g - h - q - e) AS c FROM z4 GROUP BY ALL)
SELECT g.network, g.series, g.n, g.g,
       (SELECT max(h) - min(h) FROM h WHERE h.network = g.network AND h.series = g.series) AS hour_range,
       (SELECT stddev_samp(q) FROM q WHERE q.network = g.network AND q.series = g.series) AS sd_station,
       (SELECT stddev_samp(e) FROM e WHERE e.network = g.network AND e.series = g.series) AS sd_day,
       (SELECT stddev_samp(c) FROM c WHERE c.network = g.network AND c.series = g.series) AS sd_station_day
FROM g
