-- uses: distinct_ops, validate_memory_writes
WITH seen AS (
    SELECT q.op_id, s.op, s.memory_key, s.value_json,
           CASE WHEN len(q.embedding) = len(s.embedding) AND len(list_filter(q.embedding, lambda x: x != 0)) > 0
                     AND len(list_filter(s.embedding, lambda x: x != 0)) > 0
                THEN list_cosine_similarity(q.embedding::DOUBLE[], s.embedding::DOUBLE[]) END AS score
    FROM distinct_ops q JOIN distinct_ops s USING (namespace)
    WHERE q.op = 'get' AND (s.ts, s.op_id) < (q.ts, q.op_id)
      AND s.op_id IN (SELECT op_id FROM validate_memory_writes WHERE status = 'ok')
    QUALIFY row_number() OVER (PARTITION BY q.op_id, s.memory_key ORDER BY s.ts DESC, s.op_id DESC) = 1
), hits AS (
    SELECT op_id, chr(10) || '- [' || memory_key || ']: ' || value_json AS line,
           row_number() OVER (PARTITION BY op_id ORDER BY round(score, 9) DESC NULLS LAST, memory_key) AS rank
    FROM seen WHERE op = 'save'
    QUALIFY rank <= 5
)
SELECT op_id, count(line)::INT AS n_hits,
       CASE WHEN namespace IS NULL THEN 'Memory not available - no user_id provided.'
            WHEN n_hits = 0 THEN 'No memories found for this user.'
            ELSE 'Found ' || n_hits || ' relevant memories:' || string_agg(line, '' ORDER BY rank) END AS reply
FROM distinct_ops LEFT JOIN hits USING (op_id)
WHERE op = 'get'
GROUP BY op_id, namespace
