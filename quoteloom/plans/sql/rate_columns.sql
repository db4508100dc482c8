-- What a rate row contributes to the wide table.
SELECT * EXCLUDE (seq, polled_at)
         RENAME (id AS rates_id, symbol AS rates_symbol, currencySymbol AS rates_currency_symbol,
                 type AS rates_type)
FROM staged_rates
