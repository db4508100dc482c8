WITH observed AS (
    SELECT exchangeId, count(*) FILTER (baseId IS NOT NULL AND quoteId IS NOT NULL) AS pairs
    FROM (SELECT DISTINCT exchangeId, baseId, quoteId FROM staged_markets)
    GROUP BY exchangeId
), reported AS (
    SELECT exchangeId, last(tradingPairs ORDER BY polled_at, seq) AS reported_pairs
    FROM staged_exchanges
    GROUP BY exchangeId
)
SELECT exchangeId, coalesce(pairs, 0) AS observed_pairs, reported_pairs,
       reported_pairs - observed_pairs AS difference
FROM observed FULL JOIN reported USING (exchangeId)
WHERE exchangeId IS NOT NULL
