-- Each message with its JSON object, or null if it is anything else.
SELECT *, CASE WHEN try(json_type(decode(value))) = 'OBJECT' THEN decode(value) END AS record
FROM topic_messages
