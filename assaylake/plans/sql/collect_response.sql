-- uses: distinct_events, finished_calls, request_intake
WITH items AS (
    SELECT request_id, seq, position AS place, 'function_call' AS item_type, id AS call_id, name, args AS body
    FROM finished_calls
    UNION ALL
    SELECT request_id, seq, 0, 'message', NULL, NULL, content
    FROM distinct_events WHERE kind = 'final' AND n_calls = 0 AND has_text
    UNION ALL
    SELECT request_id, seq, 0, 'function_call_output', tool_call_id, NULL, output
    FROM distinct_events WHERE kind = 'tool_result'
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY seq, place) - 1 AS position,
       item_type, call_id, name, body, nullif(user_id, '') AS user_id
FROM items JOIN request_intake USING (request_id)
WHERE outcome = 'ok'
