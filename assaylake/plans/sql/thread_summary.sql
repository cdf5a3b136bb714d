-- uses: threaded_requests, merge_messages
SELECT first_request_id, t.thread_id, n_requests, count(position) AS n_messages,
       count(*) FILTER (n_calls > 0) AS n_tool_call_messages,
       coalesce(arg_max(left(coalesce(content, ''), 300), position), 'NO RESPONSE') AS last_message
FROM (SELECT first_request_id, thread_id, count(*) AS n_requests FROM threaded_requests GROUP BY ALL) t
LEFT JOIN merge_messages USING (first_request_id)
GROUP BY 1, 2, 3
