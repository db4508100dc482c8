SELECT topic, date_trunc('minute', polled_at) AS minute_start, count(*) AS messages,
       sum(size)::BIGINT AS total_bytes, max(size) AS max_bytes,
       count(*) FILTER (size = 0) AS empty_messages
FROM (SELECT *, coalesce(octet_length(value), 0) AS size FROM topic_messages)
GROUP BY ALL
