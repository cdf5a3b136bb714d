-- uses: distinct_events, finished_calls
SELECT DISTINCT ON (r.request_id, r.seq) r.request_id, r.seq, tool_call_id AS call_id, output, c.seq AS call_seq, name,
       args
FROM distinct_events r LEFT JOIN finished_calls c
    ON c.request_id = r.request_id AND c.id = tool_call_id AND c.seq < r.seq
WHERE kind = 'tool_result'
ORDER BY c.seq DESC, position DESC
