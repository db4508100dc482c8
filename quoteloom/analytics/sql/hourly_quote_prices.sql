SELECT exchangeId, baseId, quoteId, date_trunc('hour', updated) AS hour_start,
       last(priceQuote ORDER BY updated, seq) AS price
FROM ({{timed_quotes}})
WHERE isfinite(priceQuote) AND priceQuote > 0
GROUP BY ALL
