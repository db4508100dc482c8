SELECT DISTINCT asset_id AS id, asset_name AS name, asset_rank AS rank, asset_symbol AS symbol,
       explorer
FROM ({{wide_rows}})
