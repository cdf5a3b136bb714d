-- uses: distinct_requests, request_intake
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests, count(error_text) AS n_failed,
       count(http_status) AS n_unavailable
FROM distinct_requests JOIN request_intake USING (request_id)
GROUP BY ALL
