SELECT exchangeId AS exchange_id, name, rank, upper(socket::VARCHAR) AS socket,
       exchangeUrl AS exchange_url, updated,
       min(polled_at) OVER (PARTITION BY exchangeId) AS first_polled_at,
       max(polled_at) OVER (PARTITION BY exchangeId) AS last_polled_at
FROM ({{reporting_exchanges}})
WHERE exchangeId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY exchangeId ORDER BY updated DESC, seq DESC) = 1
