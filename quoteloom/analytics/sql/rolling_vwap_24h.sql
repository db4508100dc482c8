SELECT DISTINCT ON (baseId, updated) baseId, updated, count(*) OVER one_day AS ticks,
       sum(priceUsd * volumeUsd24Hr) OVER one_day / sum(volumeUsd24Hr) OVER one_day AS vwap
FROM ({{weighted_ticks}})
WINDOW one_day AS (PARTITION BY baseId ORDER BY updated RANGE INTERVAL 24 HOUR PRECEDING)
