SELECT m.seq, quoteId, priceQuote, rateUsd AS rate_usd, r.polled_at AS rate_polled_at,
       priceQuote * rateUsd AS price_usd, priceUsd AS reported_usd
FROM staged_markets m
LEFT JOIN (FROM staged_rates WHERE isfinite(rateUsd) AND rateUsd > 0) r
       ON r.id = quoteId AND r.polled_at <= m.polled_at
WHERE isfinite(priceQuote) AND priceQuote > 0
QUALIFY row_number() OVER (PARTITION BY m.seq ORDER BY r.polled_at DESC, r.seq DESC) = 1
