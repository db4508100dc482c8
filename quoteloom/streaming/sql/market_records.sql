-- The markets among a table of records, typed.
SELECT seq, polled_at,
       record ->> 'exchangeId' AS exchangeId,
       apply([record ->> 'rank'], {{as_int}})[1] AS rank,
       record ->> 'baseSymbol' AS baseSymbol,
       record ->> 'baseId' AS baseId,
       record ->> 'quoteSymbol' AS quoteSymbol,
       record ->> 'quoteId' AS quoteId,
       try_cast(record ->> 'priceQuote' AS DOUBLE) AS priceQuote,
       try_cast(record ->> 'priceUsd' AS DOUBLE) AS priceUsd,
       try_cast(record ->> 'volumeUsd24Hr' AS DOUBLE) AS volumeUsd24Hr,
       try_cast(record ->> 'percentExchangeVolume' AS DOUBLE) AS percentExchangeVolume,
       apply([record ->> 'tradesCount24Hr'], {{as_int}})[1] AS tradesCount24Hr,
       apply([record ->> 'updated'], {{as_timestamp}})[1] AS updated
FROM records
WHERE topic = 'markets'
