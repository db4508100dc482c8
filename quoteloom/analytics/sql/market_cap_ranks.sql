WITH valued AS (
    FROM staged_assets
    WHERE id IS NOT NULL AND isfinite(supply) AND supply > 0 AND isfinite(priceUsd) AND priceUsd > 0
    QUALIFY row_number() OVER (PARTITION BY polled_at, id ORDER BY seq DESC) = 1
)
SELECT polled_at, id, supply * priceUsd AS market_cap_usd,
       rank() OVER (PARTITION BY polled_at ORDER BY market_cap_usd DESC) AS cap_rank,
       100 * market_cap_usd / sum(market_cap_usd) OVER (PARTITION BY polled_at)
           AS dominance_percent,
       rank AS reported_rank
FROM valued
