-- uses: search_arguments, pair_tool_results, returned_fingerprints, distinct_events
WITH sources AS (
    SELECT request_id, seq, content
    FROM pair_tool_results JOIN returned_fingerprints USING (request_id, seq)
    JOIN distinct_events USING (request_id, seq)
    WHERE name = 'get_embedding'
)
SELECT a.request_id, a.seq, position, s.seq AS source_seq,
       CASE WHEN argument IS NULL THEN 'no_argument' WHEN NOT valid THEN 'malformed'
            WHEN content IS NULL THEN 'no_source'
            WHEN argument = content THEN 'copied' ELSE 'altered' END AS verdict,
       hamming(if(valid, argument, NULL), content)::INT AS n_flipped
FROM search_arguments a ASOF LEFT JOIN sources s ON a.request_id = s.request_id AND a.seq > s.seq
