SELECT dimension, id, count(*) AS market_rows, min(polled_at) AS first_polled_at,
       max(polled_at) AS last_polled_at
FROM (
    SELECT 'asset', baseId, m.polled_at
    FROM staged_markets m ANTI JOIN staged_assets a ON a.id = baseId
    UNION ALL
    SELECT 'rate', quoteId, m.polled_at
    FROM staged_markets m ANTI JOIN staged_rates r ON r.id = quoteId
    UNION ALL
    SELECT 'exchange', exchangeId, m.polled_at
    FROM staged_markets m ANTI JOIN ({{reporting_exchanges}}) USING (exchangeId)
) AS unmatched(dimension, id, polled_at)
GROUP BY ALL
