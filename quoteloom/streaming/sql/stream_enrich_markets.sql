SELECT seq, exchangeId, baseId, quoteId, priceQuote, updated,
       (SELECT last(a.name ORDER BY a.polled_at, a.seq) FROM staged_assets a
        WHERE a.id = m.baseId) AS asset_name,
       (SELECT last(r.type ORDER BY r.polled_at, r.seq) FROM staged_rates r
        WHERE r.id = m.quoteId) AS quote_type,
       (SELECT last(e.name ORDER BY e.polled_at, e.seq) FROM staged_exchanges e
        WHERE e.exchangeId = m.exchangeId) AS exchange_name
FROM ({{typed_markets}}) m
