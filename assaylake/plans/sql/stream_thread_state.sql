-- uses: threaded_requests, normalize_messages, distinct_events
WITH versions AS (
    SELECT *, row_number() OVER (ORDER BY received_at, request_id, is_event, place) AS moment
    FROM threaded_requests JOIN (
        SELECT request_id, false AS is_event, position AS place, message_id, role, content, 0 AS n_calls
        FROM normalize_messages
        UNION ALL
        SELECT request_id, true, seq, message_id, if(kind = 'final', 'assistant', 'tool'), content,
               if(kind = 'final', n_calls, 0)
        FROM distinct_events WHERE kind IN ('final', 'tool_result')
    ) USING (request_id)
), winners AS (
    SELECT *, min(moment) OVER same_message AS first_moment, count(*) OVER same_message AS n_versions
    FROM versions
    WINDOW same_message AS (PARTITION BY first_request_id, message_id, if(message_id IS NULL, moment, 0))
    QUALIFY moment = max(moment) OVER same_message
)
SELECT first_request_id, thread_id, row_number() OVER (PARTITION BY first_request_id ORDER BY first_moment) AS position,
       message_id, role, content, n_calls::INT AS n_calls, request_id, n_versions
FROM winners
