FROM ({{timed_quotes}})
WHERE isfinite(priceUsd) AND priceUsd > 0
QUALIFY row_number() OVER (PARTITION BY exchangeId, baseId, quoteId, updated ORDER BY seq DESC) = 1
