WITH prices AS (
    SELECT baseId, floor(epoch(updated) / 14400) AS period, median(priceUsd) AS price
    FROM ({{usd_ticks}})
    GROUP BY ALL
)
SELECT p.baseId, p.period, ln(p.price / earlier.price) AS log_return
FROM prices p JOIN prices earlier ON earlier.baseId = p.baseId AND earlier.period = p.period - 1
