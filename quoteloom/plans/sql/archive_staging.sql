SELECT table_name, seq, polled_at,
       if(is_old AND (id IS NULL OR age > 1), 'archive', 'staging') AS place, count(*) AS copies
FROM (
    SELECT *, polled_at < TIMESTAMPTZ '2024-12-29 00:00:00+00' AS is_old,
           rank() OVER (PARTITION BY table_name, id, is_old ORDER BY polled_at DESC, seq DESC) AS age
    FROM (
        SELECT 'staged_assets' AS table_name, seq, polled_at, id FROM staged_assets
        UNION ALL SELECT 'staged_rates', seq, polled_at, id FROM staged_rates
        UNION ALL SELECT 'staged_exchanges', seq, polled_at, if(updated IS NULL, NULL, exchangeId)
                  FROM staged_exchanges
        UNION ALL SELECT 'staged_markets', seq, polled_at, NULL FROM staged_markets
    )
)
GROUP BY ALL
