SELECT seq, exchangeId, upper(socket::VARCHAR) AS socket FROM staged_exchanges
