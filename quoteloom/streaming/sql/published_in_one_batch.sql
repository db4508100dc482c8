SELECT topic, count(*) AS messages FROM ({{unnested_responses}}) GROUP BY topic
