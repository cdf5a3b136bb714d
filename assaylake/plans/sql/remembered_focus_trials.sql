-- uses: memory_store_merge
WITH named AS (
    SELECT DISTINCT ON (namespace) namespace, field.type, lower(trim(field.value ->> '$', ' ')) AS cancer_type
    FROM (FROM memory_store_merge WHERE memory_key = 'research_focus'), json_each(value_json) AS field
    WHERE field.key = 'cancer_type'
    ORDER BY field.id DESC
)
SELECT namespace, cancer_type,
       (row_number() OVER (PARTITION BY namespace ORDER BY start_date DESC NULLS LAST, trial_id))::INT AS rank,
       trial_id, drug, start_date
FROM named JOIN trials ON indication = cancer_type
WHERE phase = 'III' AND type = 'VARCHAR'
QUALIFY rank <= 5
