WITH {{clean}}
SELECT network, station, series, ts, day, value, reading_id, loaded_at FROM clean
