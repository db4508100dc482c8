-- A lambda that reads epoch milliseconds in the years 1 to 9999 as whole seconds.
lambda text: CASE WHEN trunc(try_cast(text AS DOUBLE) / 1000) BETWEEN -62135596800 AND 253402300799
                  THEN to_timestamp(trunc(try_cast(text AS DOUBLE) / 1000)) END
