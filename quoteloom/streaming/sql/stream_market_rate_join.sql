WITH records AS ({{message_records}})
SELECT m.seq, quoteId, priceQuote, r.seq AS rate_seq, rateUsd AS rate_usd,
       priceQuote * rateUsd AS price_usd
FROM ({{market_records}}) m
LEFT JOIN (FROM ({{rate_records}}) WHERE isfinite(rateUsd) AND rateUsd > 0) r
       ON r.id = quoteId AND r.polled_at BETWEEN m.polled_at - INTERVAL 10 MINUTE AND m.polled_at
WHERE quoteId IS NOT NULL AND isfinite(priceQuote) AND priceQuote > 0
QUALIFY row_number() OVER (PARTITION BY m.seq ORDER BY r.polled_at DESC, r.seq DESC) = 1
