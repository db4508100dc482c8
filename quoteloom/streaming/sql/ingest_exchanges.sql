SELECT * EXCLUDE (seq, polled_at) FROM ({{typed_exchanges}})
