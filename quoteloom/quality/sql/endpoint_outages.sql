WITH requests AS (
    SELECT *, count(*) FILTER (status < 400) OVER in_order AS successes,
           lead(polled_at) OVER in_order AS next_poll
    FROM api_responses
    WINDOW in_order AS (PARTITION BY url ORDER BY polled_at, response_id)
)
SELECT url, first(response_id ORDER BY polled_at, response_id) AS first_response_id,
       min(polled_at) AS started_at, max(polled_at) AS last_failed_at, count(*) AS failed_polls,
       last(next_poll ORDER BY polled_at, response_id) AS recovered_at
FROM requests
WHERE status IS NULL OR status >= 400
GROUP BY url, successes
