WITH prices AS (FROM ({{hourly_quote_prices}}) WHERE baseId <> quoteId)
SELECT exchangeId, hour_start, direct.baseId, outward.quoteId AS viaId, direct.quoteId,
       direct.price AS direct_price, outward.price * onward.price AS cross_price,
       cross_price / direct_price AS ratio
FROM prices direct
JOIN prices outward USING (exchangeId, hour_start)
JOIN prices onward USING (exchangeId, hour_start)
WHERE outward.baseId = direct.baseId AND outward.quoteId = onward.baseId
  AND onward.quoteId = direct.quoteId
