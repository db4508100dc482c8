WITH records AS ({{message_records}})
FROM ({{market_records}})
WHERE year(updated) = 2024
