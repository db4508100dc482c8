WITH listings AS (
    SELECT *, count(*) OVER (PARTITION BY exchangeId) AS pairs
    FROM (SELECT DISTINCT exchangeId, baseId, quoteId FROM ({{listed_quotes}}))
    QUALIFY pairs >= 10
)
SELECT a.exchangeId AS exchange_a, b.exchangeId AS exchange_b, a.pairs AS pairs_a,
       b.pairs AS pairs_b, count(*) AS shared,
       count(*) / (a.pairs + b.pairs - count(*)) AS similarity
FROM listings a JOIN listings b USING (baseId, quoteId)
WHERE a.exchangeId < b.exchangeId
GROUP BY a.exchangeId, b.exchangeId, a.pairs, b.pairs
HAVING similarity >= 0.7
