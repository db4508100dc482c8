SELECT seq, id, polled_at, priceUsd
FROM ({{typed_assets}})
WHERE id IS NOT NULL AND isfinite(priceUsd) AND priceUsd > 0
