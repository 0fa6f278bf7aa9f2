WITH {{clean}}
SELECT network, station, series, ts, value FROM clean WHERE series IN ('pm25')
