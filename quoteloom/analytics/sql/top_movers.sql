WITH market_closes AS (
    SELECT baseId, updated::DATE AS day, arg_max(priceUsd, updated) AS price
    FROM ({{usd_ticks}})
    GROUP BY exchangeId, baseId, quoteId, day
), closes AS (
    SELECT baseId, day, median(price) AS price FROM market_closes GROUP BY ALL
), moves AS (
    SELECT today.day, if(today.price > earlier.price, 'gainer', 'loser') AS side, today.baseId,
           today.price AS close_price, earlier.price AS previous_close,
           100 * (today.price - earlier.price) / earlier.price AS change_percent
    FROM closes today
    JOIN closes earlier ON earlier.baseId = today.baseId AND earlier.day = today.day - 1
    WHERE today.price <> earlier.price
)
SELECT day, side, (row_number() OVER by_size)::INT AS place, * EXCLUDE (day, side)
FROM moves
WINDOW by_size AS (PARTITION BY day, side ORDER BY abs(change_percent) DESC, baseId)
QUALIFY place <= 10
