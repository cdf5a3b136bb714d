-- uses: distinct_events
WITH numbered AS (
    SELECT *, count(*) FILTER (kind = 'final' AND n_calls > 0) OVER (PARTITION BY request_id ORDER BY seq) AS epoch
    FROM distinct_events
), fragments AS (
    SELECT request_id, epoch, seq, generate_subscripts(calls, 1) AS place, unnest(calls, recursive := true)
    FROM numbered WHERE kind = 'chunk'
)
SELECT request_id, epoch, coalesce(call_index, 0) AS call_index,
       coalesce(first(id ORDER BY seq, place) FILTER (id != ''), '') AS call_id,
       coalesce(first(name ORDER BY seq, place) FILTER (name != ''), '') AS name,
       string_agg(coalesce(args, ''), '' ORDER BY seq, place) AS args, count(*) AS n_fragments, min(seq) AS first_seq
FROM fragments
GROUP BY 1, 2, 3
