SELECT topic, field, count(DISTINCT seq) AS messages, min(polled_at) AS first_polled_at,
       max(polled_at) AS last_polled_at
FROM (SELECT *, unnest(json_keys(record)) AS field FROM ({{message_records}}))
ANTI JOIN ({{feed_fields}}) USING (topic, field)
WHERE topic IN ('assets', 'rates', 'exchanges', 'markets')
GROUP BY ALL
