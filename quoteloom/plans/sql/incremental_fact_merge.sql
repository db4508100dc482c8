-- A fact row is loaded on the first day by which some four rows that make it have all been polled.
SELECT * EXCLUDE (complete_at), min(complete_at)::DATE AS load_day
FROM (
    SELECT {{fact_values}},
           greatest(m.polled_at, a.polled_at, r.polled_at, e.polled_at) AS complete_at
    FROM staged_markets m, staged_assets a, staged_rates r, ({{reporting_exchanges}}) e
    WHERE a.id = m.baseId AND r.id = m.quoteId AND e.exchangeId = m.exchangeId
)
GROUP BY ALL
