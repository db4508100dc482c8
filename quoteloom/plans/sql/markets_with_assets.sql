SELECT DISTINCT * FROM ({{market_columns}}) JOIN ({{asset_columns}}) ON baseId = asset_id
