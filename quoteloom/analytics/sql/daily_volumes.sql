SELECT updated::DATE AS day, exchangeId, baseId, quoteId,
       last(volumeUsd24Hr ORDER BY updated, seq) AS volume_usd
FROM ({{timed_quotes}})
WHERE isfinite(volumeUsd24Hr) AND volumeUsd24Hr >= 0
GROUP BY ALL
