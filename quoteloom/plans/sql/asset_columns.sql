-- What an asset row contributes to the wide table.
SELECT * EXCLUDE (seq, polled_at, maxSupply)
         RENAME (id AS asset_id, rank AS asset_rank, symbol AS asset_symbol, name AS asset_name)
FROM staged_assets
