SELECT series || 'missing' AS scenario, 'single' AS level, series AS members FROM series_levels
UNION ALL
SELECT a.series || b.series || 'missing', 'pair', a.series || ',' || b.series
FROM series_levels AS a JOIN series_levels AS b ON a.code < b.code
UNION ALL
SELECT 'station' || series || 'missing', 'station', series FROM series_levels
