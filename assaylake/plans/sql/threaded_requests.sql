-- Each request with its thread.
-- uses: distinct_requests, request_intake
SELECT request_id, received_at, given_thread_id AS thread_id,
       if(given_thread_id IS NULL, request_id, min(request_id) OVER (PARTITION BY given_thread_id)) AS first_request_id
FROM distinct_requests JOIN request_intake USING (request_id)
