-- uses: distinct_requests
SELECT request_id,
       coalesce(nullif(custom_inputs['thread_id'], ''), nullif(context.conversation_id, '')) AS given_thread_id,
       coalesce(given_thread_id, 'thread_' || sha256(request_id::VARCHAR)) AS thread_id,
       if(map_contains(custom_inputs, 'user_id'), custom_inputs['user_id'], nullif(context.user_id, '')) AS user_id,
       coalesce(user_id, '') != '' AS has_memory,
       coalesce(len(input_items), 0)::INT AS n_messages,
       CASE WHEN error_text IS NULL THEN 'ok'
            WHEN regexp_matches(lower(error_text), 'lakebase|pg_hba|postgres|database instance') THEN 'unavailable'
            ELSE 'failed' END AS outcome,
       if(outcome = 'unavailable', 503, NULL) AS http_status
FROM distinct_requests
