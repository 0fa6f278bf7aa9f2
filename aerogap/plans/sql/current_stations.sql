SELECT station, network, station_name, latitude, longitude, elevation_m, site_type, opened, closed,
       updated_at, count(*) OVER (PARTITION BY station) AS versions
FROM stations
QUALIFY row_number() OVER (PARTITION BY station ORDER BY updated_at DESC) = 1
