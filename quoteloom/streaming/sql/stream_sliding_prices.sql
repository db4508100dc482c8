SELECT id, time_bucket(INTERVAL 5 MINUTE, polled_at) - to_minutes(back) AS window_start,
       count(*) AS messages, min(priceUsd) AS min_price, max(priceUsd) AS max_price,
       avg(priceUsd) AS avg_price
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM ({{asset_prices}}))
GROUP BY ALL
