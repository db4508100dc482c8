SELECT exchangeId, baseId, quoteId, time_bucket(INTERVAL 5 MINUTE, updated) AS window_start,
       first(priceQuote ORDER BY updated, seq) AS open_price, max(priceQuote) AS high_price,
       min(priceQuote) AS low_price, last(priceQuote ORDER BY updated, seq) AS close_price
FROM ({{timed_quotes}})
WHERE isfinite(priceQuote) AND priceQuote > 0 AND polled_at <= updated + INTERVAL 10 MINUTE
GROUP BY ALL
