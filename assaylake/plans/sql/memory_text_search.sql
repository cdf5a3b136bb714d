-- uses: distinct_ops, memory_store_merge
WITH texts AS (
    SELECT op_id, namespace, NULL AS memory_key, query_text AS text FROM distinct_ops WHERE op = 'get'
    UNION ALL
    SELECT op_id, namespace, memory_key, memory_key || ' ' || value_json FROM memory_store_merge
), weights AS (
    SELECT op_id, namespace, memory_key, term, count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY op_id)) AS weight
    FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS term FROM texts)
    GROUP BY 1, 2, 3, 4
), scored AS (
    SELECT q.op_id, m.memory_key, sum(q.weight * m.weight) AS score
    FROM weights q JOIN weights m USING (namespace, term)
    WHERE q.memory_key IS NULL AND m.memory_key IS NOT NULL
    GROUP BY ALL
)
SELECT op_id, (row_number() OVER (PARTITION BY op_id ORDER BY round(score, 9) DESC, memory_key))::INT AS rank,
       memory_key, score
FROM scored
QUALIFY rank <= 5
