SELECT *,
       100 * volume_usd / nullif(sum(volume_usd) OVER (PARTITION BY day, exchangeId), 0)
           AS percent_exchange_volume,
       rank() OVER (PARTITION BY day, exchangeId ORDER BY volume_usd DESC) AS market_rank
FROM ({{daily_volumes}})
