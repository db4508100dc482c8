WITH records AS ({{message_records}})
FROM ({{asset_records}})
