SELECT exchangeId, baseId, quoteId, max(polled_at) AS last_polled_at, max(updated) AS last_updated,
       (floor(epoch(max(polled_at))) - floor(epoch(max(updated))))::BIGINT AS age_seconds
FROM ({{listed_quotes}})
GROUP BY exchangeId, baseId, quoteId
HAVING age_seconds IS NULL OR age_seconds > 3600
