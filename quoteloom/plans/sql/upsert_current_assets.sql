SELECT * EXCLUDE (seq, polled_at, is_message), polled_at,
       CASE WHEN bool_and(is_message) OVER (PARTITION BY id) THEN 'inserted'
            WHEN is_message THEN 'updated'
            ELSE 'kept' END AS outcome
FROM (
    SELECT *, false AS is_message FROM staged_assets
    UNION ALL SELECT *, true FROM ({{typed_assets}})
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, is_message DESC, seq DESC) = 1
