FROM staged_markets WHERE year(updated) = 2024
