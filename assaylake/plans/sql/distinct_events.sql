-- Each event once.
SELECT DISTINCT ON (request_id, seq) *, coalesce(len(calls), 0) AS n_calls, coalesce(content, '') != '' AS has_text,
       if(blocks IS NULL, content, '[' || coalesce(array_to_string(blocks, ', '), '') || ']') AS output
FROM agent_events
