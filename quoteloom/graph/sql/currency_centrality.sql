WITH RECURSIVE links AS MATERIALIZED (
    SELECT baseId, quoteId, weight / sum(weight) OVER (PARTITION BY baseId) AS share
    FROM (
        SELECT baseId, quoteId, count(DISTINCT exchangeId) AS weight
        FROM ({{listed_quotes}})
        WHERE baseId <> quoteId
        GROUP BY ALL
    )
), currencies AS MATERIALIZED (
    SELECT id, count(*) OVER () AS total, id NOT IN (SELECT baseId FROM links) AS dead_end
    FROM (SELECT DISTINCT unnest([baseId, quoteId]) AS id FROM links)
), scores AS (
    SELECT *, 0 AS step, 1 / total AS score FROM currencies
    UNION ALL
    SELECT id, total, dead_end, step + 1,
           0.15 / total
           + 0.85 * (coalesce(received, 0) + sum(if(dead_end, score, 0)) OVER () / total)
    FROM scores
    LEFT JOIN (
        SELECT quoteId AS id, sum(score * share) AS received
        FROM links JOIN scores ON scores.id = baseId
        GROUP BY quoteId
    ) USING (id)
    WHERE step < 20
)
SELECT id AS currency_id, score FROM scores WHERE step = 20
