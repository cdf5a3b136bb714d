-- uses: distinct_events
SELECT request_id, seq, list_transform(string_split(content, ''), lambda c: (c = '1')::FLOAT) AS ecfp,
       length(replace(content, '0', ''))::INT AS on_bits
FROM distinct_events
WHERE kind = 'tool_result' AND length(content) = 1024 AND regexp_full_match(content, '[01]+')
