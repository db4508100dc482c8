SELECT seq, topic, field, record ->> field AS text,
       apply([record ->> field], {{as_int}})[1] AS value
FROM ({{message_records}}) JOIN ({{feed_fields}}) USING (topic)
WHERE kind = 'INTEGER'
