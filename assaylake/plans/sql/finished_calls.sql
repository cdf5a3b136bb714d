-- The calls of all finals.
-- uses: distinct_events
SELECT request_id, seq, ts, (generate_subscripts(calls, 1) - 1)::INT AS position, unnest(calls, recursive := true)
FROM distinct_events
WHERE kind = 'final'
