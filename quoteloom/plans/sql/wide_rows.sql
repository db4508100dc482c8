-- Every market row with every stored row of its asset, rate and exchange, then made distinct.
SELECT DISTINCT * EXCLUDE (exchangeId, baseId)
FROM ({{asset_columns}}), ({{rate_columns}}), ({{exchange_columns}}), ({{market_columns}})
WHERE baseId = asset_id AND quoteId = rates_id AND exchangeId = exchange_id
