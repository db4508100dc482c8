-- A lambda that reads an integer field.
lambda text: CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]*[.]?[0-9]* *')
                  THEN try_cast(trunc(try_cast(text AS DOUBLE)) AS INT) END
