SELECT DISTINCT * FROM ({{market_columns}}) JOIN ({{exchange_columns}}) ON exchangeId = exchange_id
