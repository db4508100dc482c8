SELECT 'wide' AS table_name, count(*) AS row_count,
       count(DISTINCT (exchange_id, asset_id, quoteId)) AS key_count
FROM ({{stored_wide_rows}})
UNION ALL SELECT 'dim_assets', count(*), count(DISTINCT id) FROM ({{dim_assets}})
UNION ALL SELECT 'dim_rates', count(*), count(DISTINCT id) FROM ({{dim_rates}})
UNION ALL SELECT 'dim_exchanges', count(*), count(DISTINCT exchange_id) FROM ({{dim_exchanges}})
UNION ALL SELECT 'fact_markets', count(*), count(DISTINCT (exchange_id, base_id, quote_id))
FROM ({{fact_markets}})
