-- Builds the join and counts it.
WITH joined AS (
    SELECT baseId, count(DISTINCT line) AS market_rows, count(*) AS joined_rows
    FROM (SELECT *, row_number() OVER () AS line FROM ({{market_columns}})),
         ({{asset_columns}}), ({{rate_columns}}), ({{exchange_columns}})
    WHERE baseId = asset_id AND quoteId = rates_id AND exchangeId = exchange_id
    GROUP BY baseId
)
FROM joined
JOIN (SELECT asset_id AS baseId, count(*) AS wide_rows FROM ({{wide_rows}}) GROUP BY ALL)
USING (baseId)
