SELECT DISTINCT * FROM ({{ingest_markets}})
