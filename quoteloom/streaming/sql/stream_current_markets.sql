WITH records AS ({{message_records}})
SELECT exchangeId, baseId, quoteId, seq, updated, priceQuote, priceUsd, volumeUsd24Hr
FROM ({{market_records}})
WHERE COLUMNS(['exchangeId', 'baseId', 'quoteId', 'updated']) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY exchangeId, baseId, quoteId ORDER BY updated DESC, seq DESC
) = 1
