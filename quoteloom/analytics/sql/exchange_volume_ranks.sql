SELECT *,
       100 * volume_usd / nullif(sum(volume_usd) OVER (PARTITION BY day), 0)
           AS percent_total_volume,
       rank() OVER (PARTITION BY day ORDER BY volume_usd DESC) AS exchange_rank
FROM (
    SELECT day, exchangeId, count(*) AS markets, sum(volume_usd ORDER BY volume_usd) AS volume_usd
    FROM ({{daily_volumes}})
    GROUP BY ALL
)
