WITH records AS ({{message_records}})
FROM ({{rate_records}})
