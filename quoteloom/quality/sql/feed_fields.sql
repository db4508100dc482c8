-- Each topic's fields and their types, as the staged tables have them.
SELECT topic, column_name AS field, column_type AS kind
FROM (
    SELECT 'assets' AS topic, * FROM (DESCRIBE staged_assets)
    UNION ALL SELECT 'rates', * FROM (DESCRIBE staged_rates)
    UNION ALL SELECT 'exchanges', * FROM (DESCRIBE staged_exchanges)
    UNION ALL SELECT 'markets', * FROM (DESCRIBE staged_markets)
)
WHERE column_name NOT IN ('seq', 'polled_at')
