-- The logged similarity searches with their bitstring argument.
-- uses: finished_calls
SELECT request_id, seq, position,
       if(json_type(parsed, '$.bitstring') = 'VARCHAR', parsed ->> '$.bitstring', NULL) AS argument,
       coalesce(length(argument) = 1024 AND regexp_full_match(argument, '[01]+'), false) AS valid
FROM (SELECT *, if(json_valid(args), args, NULL) AS parsed FROM finished_calls WHERE name = 'search_similar_chemicals')
