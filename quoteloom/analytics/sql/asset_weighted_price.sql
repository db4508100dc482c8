WITH closes AS (
    SELECT *, date_trunc('hour', updated) AS hour_start
    FROM ({{weighted_ticks}})
    QUALIFY updated = max(updated) OVER (PARTITION BY exchangeId, baseId, quoteId, hour_start)
)
SELECT baseId, hour_start, count(*) AS markets, sum(volumeUsd24Hr) AS volume_usd,
       sum(priceUsd * volumeUsd24Hr) / sum(volumeUsd24Hr) AS price_usd
FROM closes
GROUP BY ALL
