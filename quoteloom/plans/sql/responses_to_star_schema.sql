WITH records AS (
    SELECT response_id AS seq, topic, NULL AS polled_at,
           CASE WHEN json_type(value) = 'OBJECT' THEN value END AS record
    FROM ({{unnested_responses}})
),
staged_assets AS ({{asset_records}}),
staged_rates AS ({{rate_records}}),
staged_exchanges AS (FROM ({{exchange_records}}) WHERE year(updated) = 2024),
staged_markets AS (FROM ({{market_records}}) WHERE year(updated) = 2024)
FROM ({{fact_markets}})
