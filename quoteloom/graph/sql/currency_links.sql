SELECT baseId AS source, quoteId AS target FROM staged_markets WHERE baseId <> quoteId
UNION
SELECT quoteId, baseId FROM staged_markets WHERE baseId <> quoteId
