WITH closes AS (
    SELECT baseId, day, median(priceUsd) AS close
    FROM (
        SELECT baseId, updated::DATE AS day, arg_max(priceUsd, updated) AS priceUsd
        FROM ({{usd_ticks}})
        GROUP BY exchangeId, baseId, quoteId, day
    )
    GROUP BY ALL
),
caps AS (
    SELECT c.day + 1 AS day, c.baseId, c.close AS open,
           c.close * arg_max(a.supply, (a.polled_at, a.seq)) AS cap
    FROM closes c JOIN staged_assets a ON a.id = c.baseId AND a.polled_at::DATE <= c.day
    WHERE a.supply > 0 AND isfinite(a.supply) AND c.day + 1 IN (SELECT day FROM closes)
    GROUP BY c.day, c.baseId, c.close
),
members AS (
    SELECT day, baseId, cap / sum(cap) OVER (PARTITION BY day) AS weight,
           coalesce(close / open, 1) AS growth
    FROM (FROM caps QUALIFY row_number() OVER (PARTITION BY day ORDER BY cap DESC, baseId) <= 100)
    LEFT JOIN closes USING (day, baseId)
)
FROM members JOIN (
    SELECT day, 1000 * product(sum(weight * growth)) OVER (ORDER BY day) AS index_level
    FROM members GROUP BY day
) USING (day)
