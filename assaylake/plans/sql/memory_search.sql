-- uses: distinct_ops, memory_store_merge
WITH scored AS (
    SELECT q.op_id, m.memory_key, m.value_json,
           CASE WHEN len(q.embedding) = len(s.embedding) AND len(list_filter(q.embedding, lambda x: x != 0)) > 0
                     AND len(list_filter(s.embedding, lambda x: x != 0)) > 0
                THEN list_cosine_similarity(q.embedding::DOUBLE[], s.embedding::DOUBLE[]) END AS score
    FROM distinct_ops q JOIN memory_store_merge m USING (namespace) JOIN distinct_ops s ON s.op_id = m.op_id
    WHERE q.op = 'get'
)
SELECT op_id, (row_number() OVER (PARTITION BY op_id ORDER BY round(score, 9) DESC NULLS LAST, memory_key))::INT
    AS rank,
       memory_key, value_json, score
FROM scored
QUALIFY rank <= 5
