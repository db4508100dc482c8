WITH members AS (
    SELECT topic, field, record, json_type(record, field) AS sent,
           CASE kind WHEN 'VARCHAR' THEN true
                     WHEN 'DOUBLE' THEN try_cast(record ->> field AS DOUBLE) IS NOT NULL
                     WHEN 'INTEGER' THEN apply([record ->> field], {{as_int}})[1] IS NOT NULL
                     WHEN 'BOOLEAN' THEN apply([record ->> field], {{as_boolean}})[1] IS NOT NULL
                     ELSE apply([record ->> field], {{as_timestamp}})[1] IS NOT NULL END AS readable
    FROM ({{feed_fields}})
    LEFT JOIN (FROM ({{message_records}}) WHERE record IS NOT NULL) USING (topic)
)
SELECT topic, field, count(record) AS messages, count(record) - count(sent) AS absent,
       count(*) FILTER (sent = 'NULL') AS null_values,
       count(*) FILTER (sent <> 'NULL' AND NOT readable) AS unreadable
FROM members
GROUP BY ALL
