WITH RECURSIVE links AS MATERIALIZED ({{currency_links}}),
reached(currency_id, hops, nearest_fiat) USING KEY (currency_id) AS (
    SELECT DISTINCT id, 0, id FROM staged_rates WHERE type = 'fiat' AND id IS NOT NULL
    UNION ALL
    SELECT target, min(hops) + 1, min(nearest_fiat)
    FROM reached JOIN links ON source = currency_id
    WHERE target NOT IN (SELECT currency_id FROM recurring.reached)
    GROUP BY target
)
FROM (SELECT DISTINCT source AS currency_id FROM links) LEFT JOIN reached USING (currency_id)
