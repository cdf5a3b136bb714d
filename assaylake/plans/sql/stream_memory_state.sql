-- uses: distinct_ops, validate_memory_writes
SELECT DISTINCT ON (namespace, memory_key) namespace, memory_key, op = 'save' AS live,
       if(op = 'save', value_json, NULL) AS value_json, op_id, ts AS updated_at
FROM distinct_ops JOIN validate_memory_writes USING (op_id, op)
WHERE status = 'ok'
ORDER BY ts DESC, op_id DESC
