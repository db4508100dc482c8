-- Spreads the smallest id along links until nothing changes.
WITH RECURSIVE links AS MATERIALIZED ({{currency_links}}),
labels(currency_id, component_id) USING KEY (currency_id) AS (
    SELECT DISTINCT source, source FROM links
    UNION ALL
    SELECT target, min(changed.component_id)
    FROM labels changed
    JOIN links ON source = changed.currency_id
    JOIN recurring.labels known ON known.currency_id = target
    WHERE changed.component_id < known.component_id
    GROUP BY target
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
