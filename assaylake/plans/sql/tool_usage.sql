-- uses: distinct_events, finished_calls
WITH waits AS (
    SELECT DISTINCT ON (c.request_id, c.seq, position) name, c.request_id,
           (epoch_us(r.ts) - epoch_us(c.ts)) / 1000 AS wait
    FROM finished_calls c
    LEFT JOIN (FROM distinct_events WHERE kind = 'tool_result') r
        ON r.request_id = c.request_id AND tool_call_id = c.id AND r.seq > c.seq
    ORDER BY r.seq
)
SELECT name, count(*) AS n_calls, count(DISTINCT request_id) AS n_requests, count(wait) AS n_answered,
       median(wait) AS median_wait_ms, max(wait) AS max_wait_ms
FROM waits
GROUP BY name
