SELECT baseId, quoteId, hour_start, count(*) AS exchanges,
       first(exchangeId ORDER BY price, exchangeId) AS low_exchange, min(price) AS low_price,
       first(exchangeId ORDER BY price DESC, exchangeId) AS high_exchange, max(price) AS high_price,
       100 * (max(price) - min(price)) / min(price) AS spread_percent
FROM ({{hourly_quote_prices}})
GROUP BY ALL
HAVING count(*) > 1
