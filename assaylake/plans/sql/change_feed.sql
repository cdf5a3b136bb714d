-- uses: changed_compounds
WITH later AS (SELECT * EXCLUDE (commit_version) FROM changed_compounds)
SELECT * EXCLUDE (ecfp), len(list_filter(ecfp, lambda x: x = 1))::INT AS on_bits
FROM (
    SELECT if(zinc_id IN (SELECT zinc_id FROM later), 'update_preimage', 'delete') AS change_type, *
    FROM (FROM compounds EXCEPT FROM later)
    UNION ALL
    SELECT if(zinc_id IN (SELECT zinc_id FROM compounds), 'update_postimage', 'insert'), *
    FROM (FROM later EXCEPT FROM compounds)
)
