-- What a market row contributes to the wide table, after its two other join keys.
SELECT exchangeId, baseId, quoteSymbol, quoteId, priceQuote, percentExchangeVolume, updated
FROM staged_markets
