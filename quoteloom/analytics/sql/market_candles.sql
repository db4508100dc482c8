SELECT exchangeId, baseId, quoteId, period, date_trunc(period, updated) AS period_start,
       arg_min(priceUsd, updated) AS open_price, max(priceUsd) AS high_price,
       min(priceUsd) AS low_price, arg_max(priceUsd, updated) AS close_price, count(*) AS ticks
FROM (SELECT *, unnest(['hour', 'day']) AS period FROM ({{usd_ticks}}))
GROUP BY ALL
