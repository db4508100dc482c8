WITH leaders AS (
    SELECT baseId FROM ({{usd_ticks}}) GROUP BY baseId ORDER BY count(*) DESC, baseId LIMIT 100
), returns AS (
    FROM ({{period_returns}}) SEMI JOIN leaders USING (baseId)
)
SELECT a.baseId AS asset_a, b.baseId AS asset_b, count(*) AS periods,
       CASE WHEN count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM returns a JOIN returns b ON a.period = b.period AND a.baseId < b.baseId
GROUP BY a.baseId, b.baseId
HAVING count(*) >= 8
