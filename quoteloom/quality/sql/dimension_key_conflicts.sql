WITH described AS (
    SELECT 'asset' AS dimension, id, ['name', 'rank', 'symbol', 'explorer'] AS names,
           [name, rank::VARCHAR, symbol, explorer] AS description
    FROM staged_assets
    UNION
    SELECT 'rate', id, ['symbol', 'currencySymbol', 'type'], [symbol, currencySymbol, type]
    FROM staged_rates
    UNION
    SELECT 'exchange', exchangeId, ['name', 'rank', 'socket', 'exchangeUrl'],
           [name, rank::VARCHAR, socket::VARCHAR, exchangeUrl]
    FROM ({{reporting_exchanges}})
)
SELECT dimension, id, len(seen) AS descriptions,
       array_to_string(
           filter(names, lambda name, n: list_unique(apply(seen, lambda one: [one[n]])) > 1),
           ','
       ) AS differing
FROM (SELECT dimension, id, names, list(description) AS seen FROM described GROUP BY ALL)
WHERE id IS NOT NULL AND len(seen) > 1
