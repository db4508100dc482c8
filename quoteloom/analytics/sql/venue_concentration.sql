WITH venues AS (
    SELECT day, baseId, sum(volume_usd) AS volume,
           sum(volume_usd) / sum(sum(volume_usd)) OVER (PARTITION BY day, baseId) AS share
    FROM ({{daily_volumes}})
    WHERE volume_usd > 0
    GROUP BY day, baseId, exchangeId
)
SELECT day, baseId, count(*) AS exchanges, sum(volume) AS volume_usd,
       100 * max(share) AS largest_share_percent, 1 / sum(share * share) AS effective_exchanges
FROM venues
GROUP BY ALL
