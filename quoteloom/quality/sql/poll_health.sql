WITH polls AS (
    SELECT *, try(json_array_length(body, '$.data')) AS elements,
           CASE WHEN status IS NULL OR status >= 400 THEN 'failed'
                WHEN try(json_type(body)) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN elements > 0 THEN 'delivered'
                ELSE 'empty' END AS outcome
    FROM api_responses
)
SELECT feed, date_trunc('hour', polled_at) AS hour_start, count(*) AS polls,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'unreadable') AS unreadable,
       count(*) FILTER (outcome = 'empty') AS empty,
       count(*) FILTER (outcome = 'delivered') AS delivered,
       sum(if(outcome = 'delivered', elements, 0))::BIGINT AS records
FROM polls
GROUP BY ALL
