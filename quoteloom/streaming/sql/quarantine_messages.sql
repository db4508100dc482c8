WITH checked AS (
    SELECT *, topic IN ('exchanges', 'markets') AS timed,
           apply([record ->> 'updated'], {{as_timestamp}})[1] AS updated,
           CASE topic WHEN 'markets' THEN record ->> ['exchangeId', 'baseId', 'quoteId']
                      WHEN 'exchanges' THEN record ->> ['exchangeId']
                      ELSE record ->> ['id'] END AS ids
    FROM ({{message_records}})
    WHERE topic IN ('assets', 'rates', 'exchanges', 'markets')
)
SELECT seq, topic,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN record IS NULL THEN 'malformed'
            WHEN list_count(ids) < len(ids) THEN 'no_key'
            WHEN timed AND updated IS NULL THEN 'bad_time'
            WHEN timed AND year(updated) <> 2024 THEN 'wrong_year' END AS reason
FROM checked
WHERE reason IS NOT NULL
