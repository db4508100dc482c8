WITH ticks AS ({{usd_ticks}})
SELECT t.exchangeId, t.baseId, t.quoteId, t.updated, t.priceUsd,
       earlier.updated AS earlier_updated, earlier.priceUsd AS earlier_price,
       100 * (t.priceUsd - earlier.priceUsd) / earlier.priceUsd AS change_percent
FROM ticks t
ASOF LEFT JOIN ticks earlier
  ON t.exchangeId = earlier.exchangeId AND t.baseId = earlier.baseId
 AND t.quoteId = earlier.quoteId AND t.updated - INTERVAL 24 HOUR >= earlier.updated
