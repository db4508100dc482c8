WITH kinds AS (
    SELECT id AS quoteId, last(type ORDER BY polled_at, seq) AS kind FROM staged_rates GROUP BY id
), volumes AS (
    SELECT *, coalesce(kind, 'unknown') AS quote_type
    FROM ({{daily_volumes}}) LEFT JOIN kinds USING (quoteId)
)
SELECT day,
       ['detail', 'exchange', 'quote_type', 'total'][grouping(exchangeId, quote_type) + 1] AS level,
       exchangeId, quote_type, count(*) AS markets, count(DISTINCT baseId) AS assets,
       sum(volume_usd) AS volume_usd
FROM volumes
GROUP BY day, CUBE (exchangeId, quote_type)
