-- DuckDB's reader lets trailing commas and non-finite numbers pass, so those are sought outside the strings.
-- uses: distinct_ops
SELECT op_id, op,
       CASE WHEN namespace IS NULL THEN 'no_user' WHEN memory_key IS NULL THEN 'no_key' WHEN op = 'delete' THEN 'ok'
            WHEN value_json IS NULL OR NOT json_valid(value_json)
                 OR regexp_matches(regexp_replace(value_json, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
                THEN 'invalid_json'
            WHEN json_type(value_json) != 'OBJECT' THEN 'not_object' ELSE 'ok' END AS status
FROM distinct_ops
WHERE op IN ('save', 'delete')
