SELECT seq, topic, 'updated' AS field, record ->> 'updated' AS text,
       apply([record ->> 'updated'], {{as_timestamp}})[1] AS value
FROM ({{message_records}})
WHERE topic IN ('exchanges', 'markets')
