WITH marked AS (
    SELECT exchangeId, updated, updated > lag(updated) OVER in_order + INTERVAL 30 MINUTE AS starts
    FROM staged_markets
    WHERE exchangeId IS NOT NULL AND updated IS NOT NULL
    WINDOW in_order AS (PARTITION BY exchangeId ORDER BY updated)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY exchangeId ORDER BY updated) AS number
    FROM marked
)
SELECT exchangeId, min(updated) AS session_start, max(updated) AS session_end, count(*) AS quotes
FROM numbered
GROUP BY exchangeId, number
