-- Applies the recurrence one tick at a time.
WITH RECURSIVE ticks AS MATERIALIZED (
    SELECT exchangeId, baseId, quoteId, updated, priceUsd, row_number() OVER in_order AS place,
           pow(0.5, (epoch(updated) - epoch(lag(updated) OVER in_order)) / 3600) AS kept
    FROM ({{usd_ticks}})
    WINDOW in_order AS (PARTITION BY exchangeId, baseId, quoteId ORDER BY updated)
), walk AS (
    SELECT *, priceUsd AS smoothed FROM ticks WHERE place = 1
    UNION ALL
    SELECT t.*, t.kept * walk.smoothed + (1 - t.kept) * t.priceUsd
    FROM walk
    JOIN ticks t ON t.exchangeId = walk.exchangeId AND t.baseId = walk.baseId
                AND t.quoteId = walk.quoteId AND t.place = walk.place + 1
)
SELECT * EXCLUDE (place, kept) FROM walk
