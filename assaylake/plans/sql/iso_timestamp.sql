-- uses: distinct_requests
SELECT request_id, replace(strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS iso_text,
       epoch_us(received_at) / 1000000 AS epoch_seconds
FROM distinct_requests
