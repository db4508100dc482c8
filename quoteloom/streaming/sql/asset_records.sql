-- The assets among a table of records, typed.
SELECT seq, polled_at,
       record ->> 'id' AS id,
       apply([record ->> 'rank'], {{as_int}})[1] AS rank,
       record ->> 'symbol' AS symbol,
       record ->> 'name' AS name,
       try_cast(record ->> 'supply' AS DOUBLE) AS supply,
       try_cast(record ->> 'maxSupply' AS DOUBLE) AS maxSupply,
       try_cast(record ->> 'marketCapUsd' AS DOUBLE) AS marketCapUsd,
       try_cast(record ->> 'volumeUsd24Hr' AS DOUBLE) AS volumeUsd24Hr,
       try_cast(record ->> 'priceUsd' AS DOUBLE) AS priceUsd,
       try_cast(record ->> 'changePercent24Hr' AS DOUBLE) AS changePercent24Hr,
       try_cast(record ->> 'vwap24Hr' AS DOUBLE) AS vwap24Hr,
       record ->> 'explorer' AS explorer
FROM records
WHERE topic = 'assets'
