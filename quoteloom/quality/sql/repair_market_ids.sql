WITH known AS (
    SELECT DISTINCT kind, id, apply([id, symbol], {{as_folded}}) AS folded
    FROM (
        SELECT 'exchange' AS kind, exchangeId AS id, NULL AS symbol FROM staged_exchanges
        UNION SELECT 'currency', id, symbol FROM staged_assets
        UNION SELECT 'currency', id, symbol FROM staged_rates
    )
    WHERE id IS NOT NULL
),
sent AS (
    SELECT *, apply([id, symbol], {{as_folded}}) AS folded
    FROM (
        SELECT seq, 1 AS side, 'exchange' AS kind, exchangeId AS id, NULL AS symbol
        FROM staged_markets
        UNION SELECT seq, 2, 'currency', baseId, baseSymbol FROM staged_markets
        UNION SELECT seq, 3, 'currency', quoteId, quoteSymbol FROM staged_markets
    )
),
matches AS (
    SELECT seq, side, id,
           EXISTS (FROM known k WHERE k.kind = s.kind AND k.id = s.id) AS is_exact,
           coalesce(
               (SELECT list(DISTINCT k.id) FROM known k
                WHERE k.kind = s.kind AND k.folded[1] = s.folded[1]),
               (SELECT list(DISTINCT k.id) FROM known k
                WHERE s.id IS NULL AND k.folded[2] = s.folded[2] AND s.folded[2] <> ''),
               []
           ) AS ids
    FROM sent s
),
resolved AS (
    SELECT seq,
           list(if(NOT is_exact AND len(ids) = 1, ids[1], id) ORDER BY side) AS ids,
           list(CASE WHEN is_exact THEN 'exact' WHEN len(ids) <> 1 THEN 'unresolved'
                     WHEN id IS NULL THEN 'symbol' ELSE 'folded' END ORDER BY side) AS rules
    FROM matches GROUP BY seq
)
SELECT seq, ids[1] AS exchangeId, ids[2] AS baseId, ids[3] AS quoteId,
       rules[1] AS exchange_rule, rules[2] AS base_rule, rules[3] AS quote_rule
FROM resolved
