WITH polls AS (
    FROM staged_assets
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, polled_at ORDER BY seq DESC) = 1
), changes AS (
    FROM polls
    QUALIFY (name, rank, symbol, explorer) IS DISTINCT FROM
            lag((name, rank, symbol, explorer)) OVER (PARTITION BY id ORDER BY polled_at)
)
SELECT id, (row_number() OVER by_poll)::INT AS version, name, rank, symbol, explorer,
       polled_at AS valid_from, lead(polled_at) OVER by_poll AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW by_poll AS (PARTITION BY id ORDER BY polled_at)
