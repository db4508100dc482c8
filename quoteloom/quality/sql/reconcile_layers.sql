WITH records AS (
    SELECT response_id AS seq, topic, NULL AS polled_at,
           CASE WHEN json_type(value) = 'OBJECT' THEN value END AS record
    FROM ({{unnested_responses}})
),
assets AS ({{asset_records}}),
rates AS ({{rate_records}}),
exchanges AS (FROM ({{exchange_records}}) WHERE year(updated) = 2024),
markets AS (FROM ({{market_records}}) WHERE year(updated) = 2024),
traded AS (
    FROM markets
    WHERE baseId IN (SELECT id FROM assets) AND quoteId IN (SELECT id FROM rates)
      AND exchangeId IN (SELECT exchangeId FROM exchanges)
),
layers AS (
    SELECT seq, 'published' AS layer FROM records
    UNION ALL SELECT seq, 'staged' FROM assets
    UNION ALL SELECT seq, 'staged' FROM rates
    UNION ALL SELECT seq, 'staged' FROM exchanges
    UNION ALL SELECT seq, 'staged' FROM markets
    UNION ALL SELECT seq, 'joined' FROM assets WHERE id IN (SELECT baseId FROM traded)
    UNION ALL SELECT seq, 'joined' FROM rates WHERE id IN (SELECT quoteId FROM traded)
    UNION ALL SELECT seq, 'joined' FROM exchanges SEMI JOIN traded USING (exchangeId)
    UNION ALL SELECT seq, 'joined' FROM traded
)
SELECT response_id, feed, count(*) FILTER (layer = 'published') AS received,
       count(*) FILTER (layer = 'published') AS published,
       count(*) FILTER (layer = 'staged') AS staged, count(*) FILTER (layer = 'joined') AS joined
FROM api_responses LEFT JOIN layers ON seq = response_id
GROUP BY ALL
