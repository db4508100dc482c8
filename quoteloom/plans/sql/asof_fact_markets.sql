SELECT m.seq, {{fact_values}}
FROM staged_markets m, staged_assets a, staged_rates r, ({{reporting_exchanges}}) e
WHERE a.id = m.baseId AND r.id = m.quoteId AND e.exchangeId = m.exchangeId
  AND greatest(a.polled_at, r.polled_at, e.polled_at) <= m.polled_at
QUALIFY row_number() OVER (
    PARTITION BY m.seq ORDER BY (a.polled_at, a.seq, r.polled_at, r.seq, e.polled_at, e.seq) DESC
) = 1
