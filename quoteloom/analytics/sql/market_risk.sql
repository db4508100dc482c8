WITH steps AS (
    SELECT *, ln(priceUsd / lag(priceUsd) OVER in_day) AS step, max(priceUsd) OVER in_day AS peak
    FROM ({{usd_ticks}})
    WINDOW in_day AS (PARTITION BY exchangeId, baseId, quoteId, updated::DATE ORDER BY updated)
)
SELECT exchangeId, baseId, quoteId, updated::DATE AS day, count(*) AS ticks,
       sqrt(sum(step * step)) AS volatility, max((peak - priceUsd) / peak) AS max_drawdown
FROM steps
GROUP BY ALL
HAVING count(*) > 1
