-- The fact's columns, from a market m, an asset a, a rate r and an exchange e.
m.exchangeId AS exchange_id, m.baseId AS base_id, m.quoteId AS quote_id, a.supply,
a.marketCapUsd AS market_cap_usd, m.priceQuote AS price_quote, a.priceUsd AS price_usd,
r.rateUsd AS rates_usd, a.volumeUsd24Hr AS volume_usd, a.changePercent24Hr AS change_percent,
a.vwap24Hr AS vwap, m.percentExchangeVolume AS percent_exchange_volume,
e.percentTotalVolume AS percent_total_volume, e.tradingPairs AS trading_pairs,
strftime(m.updated, '%Y-%m-%d %H:%M:%S') AS updated
