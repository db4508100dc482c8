-- Walks every asset's prices one message at a time.
WITH RECURSIVE prices AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS place FROM ({{asset_prices}})
), walk AS (
    SELECT *, priceUsd AS anchor_price, NULL::VARCHAR AS direction, priceUsd AS next_anchor
    FROM prices
    WHERE place = 1
    UNION ALL
    SELECT prices.*, walk.next_anchor,
           CASE WHEN prices.priceUsd >= 1.02::DOUBLE * walk.next_anchor THEN 'up'
                WHEN prices.priceUsd <= 0.98::DOUBLE * walk.next_anchor THEN 'down' END AS moved,
           if(moved IS NULL, walk.next_anchor, prices.priceUsd)
    FROM walk JOIN prices ON prices.id = walk.id AND prices.place = walk.place + 1
)
SELECT seq, id, polled_at, priceUsd, anchor_price, direction FROM walk WHERE direction IS NOT NULL
