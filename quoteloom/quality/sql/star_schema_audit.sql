-- Joins the fact to each dimension and counts what comes out.
WITH uses AS (
    SELECT line, unnest(['dim_assets', 'dim_rates', 'dim_exchanges']) AS dimension,
           unnest([base_id, quote_id, exchange_id]) AS id
    FROM (SELECT *, row_number() OVER () AS line FROM ({{fact_markets}}))
), described AS (
    SELECT *, row_number() OVER (PARTITION BY dimension, id) AS description
    FROM (
        SELECT 'dim_assets' AS dimension, id FROM ({{dim_assets}})
        UNION ALL SELECT 'dim_rates', id FROM ({{dim_rates}})
        UNION ALL SELECT 'dim_exchanges', exchange_id FROM ({{dim_exchanges}})
    )
)
SELECT dimension, count(DISTINCT line) AS fact_rows,
       count(line) - count(description) AS orphan_rows,
       count(DISTINCT id) FILTER (description > 1) AS ambiguous_ids,
       count(description) AS joined_rows
FROM (SELECT unnest(['dim_assets', 'dim_rates', 'dim_exchanges']) AS dimension)
LEFT JOIN uses USING (dimension)
LEFT JOIN described USING (dimension, id)
GROUP BY dimension
