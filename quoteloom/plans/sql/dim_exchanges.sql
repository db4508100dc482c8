SELECT DISTINCT exchange_id, exchange_name AS name, exchange_rank AS rank, socket, exchange_url
FROM ({{wide_rows}})
