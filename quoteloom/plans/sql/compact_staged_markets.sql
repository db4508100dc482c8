SELECT * EXCLUDE (seq, polled_at), min(polled_at) AS first_polled_at,
       max(polled_at) AS last_polled_at, count(DISTINCT seq) AS messages
FROM staged_markets
GROUP BY ALL
