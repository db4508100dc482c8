SELECT seq, strftime(updated, '%Y-%m-%d %H:%M:%S') AS updated FROM staged_markets
