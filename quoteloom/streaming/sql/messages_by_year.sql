SELECT topic, year(value)::INT AS year, count(*) AS messages FROM ({{time_fields}}) GROUP BY ALL
