SELECT upper(trim(symbol, ' ')) AS ticker, count(DISTINCT id) AS id_count,
       list(DISTINCT id ORDER BY id) AS ids
FROM (
    SELECT symbol, id FROM staged_assets
    UNION SELECT symbol, id FROM staged_rates
    UNION SELECT baseSymbol, baseId FROM staged_markets
    UNION SELECT quoteSymbol, quoteId FROM staged_markets
)
WHERE id IS NOT NULL AND ticker <> ''
GROUP BY ticker
HAVING id_count > 1
