-- The exchanges among a table of records, typed.
SELECT seq, polled_at,
       record ->> 'exchangeId' AS exchangeId,
       record ->> 'name' AS name,
       apply([record ->> 'rank'], {{as_int}})[1] AS rank,
       try_cast(record ->> 'percentTotalVolume' AS DOUBLE) AS percentTotalVolume,
       try_cast(record ->> 'volumeUsd' AS DOUBLE) AS volumeUsd,
       apply([record ->> 'tradingPairs'], {{as_int}})[1] AS tradingPairs,
       apply([record ->> 'socket'], {{as_boolean}})[1] AS socket,
       record ->> 'exchangeUrl' AS exchangeUrl,
       apply([record ->> 'updated'], {{as_timestamp}})[1] AS updated
FROM records
WHERE topic = 'exchanges'
