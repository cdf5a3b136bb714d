-- uses: valid_queries, distinct_changes
SELECT query_id, change_id, zinc_id, commit_version,
       bit_count(asked & bits) / greatest(bit_count(asked | bits), 1) AS tanimoto
FROM valid_queries, distinct_changes
WHERE change_type != 'delete' AND 5 * bit_count(asked & bits) >= 3 * greatest(bit_count(asked | bits), 1)
