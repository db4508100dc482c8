-- What an exchange row contributes to the wide table.
SELECT exchangeId AS exchange_id, name AS exchange_name, rank AS exchange_rank,
       upper(socket::VARCHAR) AS socket, percentTotalVolume, volumeUsd, tradingPairs,
       exchangeUrl AS exchange_url
FROM ({{reporting_exchanges}})
