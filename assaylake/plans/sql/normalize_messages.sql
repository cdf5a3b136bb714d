-- uses: distinct_requests
SELECT request_id, (generate_subscripts(input_items, 1) - 1)::INT AS position, unnest(input_items).id AS message_id,
       unnest(input_items).role AS role, unnest(input_items).content AS content,
       coalesce(cardinality(custom_inputs), 0)::INT AS n_custom_inputs
FROM distinct_requests
