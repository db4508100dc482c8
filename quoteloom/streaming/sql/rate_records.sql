-- The rates among a table of records, typed.
SELECT seq, polled_at,
       record ->> 'id' AS id,
       record ->> 'symbol' AS symbol,
       record ->> 'currencySymbol' AS currencySymbol,
       record ->> 'type' AS type,
       try_cast(record ->> 'rateUsd' AS DOUBLE) AS rateUsd
FROM records
WHERE topic = 'rates'
