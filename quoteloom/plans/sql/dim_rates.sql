SELECT DISTINCT rates_id AS id, rates_symbol AS symbol, rates_currency_symbol AS currency_Symbol,
       rates_type AS type
FROM ({{wide_rows}})
