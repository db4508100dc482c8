WITH records AS ({{message_records}})
FROM ({{exchange_records}})
WHERE year(updated) = 2024
