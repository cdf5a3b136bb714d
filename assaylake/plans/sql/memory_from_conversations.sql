-- uses: finished_calls, request_intake
WITH writes AS (
    SELECT *, replace(user_id, '.', '-') AS namespace,
           if(json_type(parsed, '$.memory_key') = 'VARCHAR', parsed ->> '$.memory_key', NULL) AS memory_key,
           if(json_type(parsed, '$.memory_data_json') = 'VARCHAR', parsed ->> '$.memory_data_json', NULL) AS value_json
    FROM (SELECT *, if(json_valid(args), args, NULL) AS parsed FROM finished_calls)
    JOIN request_intake USING (request_id)
    WHERE has_memory
), deciding AS (
    SELECT DISTINCT ON (namespace, memory_key) *
    FROM writes
    WHERE memory_key IS NOT NULL AND (
        name = 'delete_user_memory'
        OR name = 'save_user_memory' AND json_type(if(json_valid(value_json), value_json, NULL)) = 'OBJECT'
           AND NOT regexp_matches(regexp_replace(value_json, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf'))
    ORDER BY ts DESC, request_id DESC, seq DESC, position DESC
)
SELECT namespace, memory_key, value_json, request_id, seq FROM deciding WHERE name = 'save_user_memory'
