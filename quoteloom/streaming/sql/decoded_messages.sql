SELECT seq, decode(value) AS message FROM topic_messages
