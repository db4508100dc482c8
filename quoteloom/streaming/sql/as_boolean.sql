-- A lambda that reads a boolean field.
lambda text: CASE WHEN lower(trim(text)) IN ('true', 't', 'yes', 'y', '1') THEN true
                  WHEN lower(trim(text)) IN ('false', 'f', 'no', 'n', '0') THEN false END
