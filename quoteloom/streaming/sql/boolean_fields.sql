SELECT seq, topic, 'socket' AS field, record ->> 'socket' AS text,
       apply([record ->> 'socket'], {{as_boolean}})[1] AS value
FROM ({{message_records}})
WHERE topic = 'exchanges'
