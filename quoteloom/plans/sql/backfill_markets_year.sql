WITH records AS ({{message_records}}),
restaged AS (FROM ({{market_records}}) WHERE year(updated) = 2025),
target AS (
    FROM restaged
    UNION ALL
    FROM staged_markets kept ANTI JOIN restaged ON kept.updated::DATE = restaged.updated::DATE
)
SELECT updated::DATE AS day, count(*) AS row_count, count(DISTINCT exchangeId) AS exchange_count,
       max(updated) AS last_updated
FROM target
GROUP BY ALL
