-- Checks every market on every polled day.
WITH presence AS (
    SELECT exchangeId, baseId, quoteId, list(DISTINCT polled_at::DATE) AS days
    FROM ({{listed_quotes}})
    GROUP BY ALL
), calendar AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT unnest(days) AS day FROM presence)
)
SELECT day, exchangeId, baseId, quoteId, previous_day,
       CASE WHEN day = list_min(days) THEN 'new'
            WHEN list_contains(days, day) THEN 'returned'
            ELSE 'gone' END AS event
FROM presence, calendar
WHERE list_contains(days, day) <> list_contains(days, previous_day)
