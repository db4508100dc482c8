SELECT value AS message FROM ({{feed_topics}})
