SELECT seq, polled_at, topic, decode(value) AS value
FROM topic_messages
WHERE topic IN ('assets', 'rates', 'exchanges', 'markets')
