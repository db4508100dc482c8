SELECT seq, exchangeId, baseId, quoteId, updated, priceUsd,
       median(priceUsd) OVER asset_hour AS median_price, priceUsd / median_price AS ratio
FROM ({{usd_ticks}})
WINDOW asset_hour AS (PARTITION BY baseId, date_trunc('hour', updated))
QUALIFY count(*) OVER asset_hour >= 5 AND (ratio > 1.25 OR ratio < 0.8)
