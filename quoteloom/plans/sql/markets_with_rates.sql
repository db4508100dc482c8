SELECT DISTINCT * FROM ({{market_columns}}) JOIN ({{rate_columns}}) ON quoteId = rates_id
