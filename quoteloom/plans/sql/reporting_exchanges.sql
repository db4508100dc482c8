SELECT * FROM staged_exchanges WHERE updated IS NOT NULL
