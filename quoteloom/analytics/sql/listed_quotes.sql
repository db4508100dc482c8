FROM staged_markets WHERE exchangeId IS NOT NULL AND baseId IS NOT NULL AND quoteId IS NOT NULL
