-- uses: changed_compounds
SELECT * EXCLUDE (ecfp, commit_version),
       array_to_string(list_transform(ecfp, lambda x: if(x = 1, '1', '0')), '') AS bitstring, commit_version
FROM changed_compounds
WHERE len(ecfp) = 1024 AND len(list_filter(ecfp, lambda x: x IN (0, 1))) = 1024
