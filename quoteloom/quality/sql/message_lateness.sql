SELECT topic, date_trunc('hour', polled_at) AS hour_start, count(*) AS messages,
       count(*) FILTER (newest_poll > polled_at) AS late_messages,
       max(epoch_us(newest_poll) - epoch_us(polled_at)) / 1e6 AS max_delay_seconds
FROM (
    SELECT *, max(polled_at) OVER (PARTITION BY topic ORDER BY seq) AS newest_poll
    FROM topic_messages
)
GROUP BY ALL
