FROM ({{listed_quotes}}) WHERE updated IS NOT NULL
