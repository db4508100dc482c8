WITH assets AS (
    SELECT id AS asset_id, last(priceUsd ORDER BY polled_at, seq) AS usd
    FROM staged_assets
    WHERE id IS NOT NULL AND isfinite(priceUsd) AND priceUsd > 0
    GROUP BY id
), fiat AS (
    SELECT id AS fiat_id, last(currencySymbol ORDER BY polled_at, seq) AS currency_symbol,
           last(rateUsd ORDER BY polled_at, seq) AS rate
    FROM staged_rates
    WHERE id IS NOT NULL AND type = 'fiat' AND isfinite(rateUsd) AND rateUsd > 0
    GROUP BY id
)
SELECT asset_id, fiat_id, currency_symbol, usd / rate AS price FROM assets, fiat
