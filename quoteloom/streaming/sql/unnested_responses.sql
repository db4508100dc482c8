SELECT response_id, (generate_subscripts(elements, 1) - 1)::INT AS element_index, feed AS topic,
       coalesce(unnest(elements)::VARCHAR, 'null') AS value
FROM (
    SELECT *, try(json_extract(body, '$.data[*]')) AS elements FROM api_responses WHERE status < 400
)
