WITH ticks AS ({{usd_ticks}}),
grid AS (
    SELECT DISTINCT exchangeId, baseId, quoteId,
           unnest(generate_series(date_trunc('hour', updated), until, INTERVAL 1 HOUR)) AS grid_time
    FROM (
        SELECT *, least(updated + INTERVAL 24 HOUR, max(updated) OVER market) AS until
        FROM ticks
        WINDOW market AS (PARTITION BY exchangeId, baseId, quoteId)
    )
)
SELECT grid.*, priceUsd, updated
FROM grid
ASOF JOIN ticks ON grid.exchangeId = ticks.exchangeId AND grid.baseId = ticks.baseId
               AND grid.quoteId = ticks.quoteId AND grid_time >= updated
WHERE grid_time <= updated + INTERVAL 24 HOUR
