-- uses: changed_compounds
SELECT * EXCLUDE (ecfp, commit_version), len(ecfp)::INT AS width,
       len(list_filter(ecfp, lambda x: x = 1))::INT AS on_bits, commit_version
FROM changed_compounds
