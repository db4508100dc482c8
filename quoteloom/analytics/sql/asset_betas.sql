WITH returns AS ({{period_returns}}),
leader AS (
    SELECT baseId FROM ({{usd_ticks}}) GROUP BY baseId ORDER BY count(*) DESC, baseId LIMIT 1
)
SELECT y.baseId, x.baseId AS benchmark_id, count(*) AS periods,
       CASE WHEN count(DISTINCT x.log_return) > 1
            THEN regr_slope(y.log_return, x.log_return) END AS beta,
       CASE WHEN count(DISTINCT x.log_return) > 1 AND count(DISTINCT y.log_return) > 1
            THEN corr(y.log_return, x.log_return) END AS correlation
FROM returns y JOIN returns x ON x.period = y.period AND x.baseId <> y.baseId
WHERE x.baseId IN (FROM leader)
GROUP BY y.baseId, x.baseId
HAVING count(*) >= 8
