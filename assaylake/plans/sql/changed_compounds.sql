-- The catalog after each compound's deciding change.
SELECT zinc_id, smiles, mwt, logp, reactive, purchasable, tranche_name, sps, fraction_csp3, ring_count, ecfp,
       NULL::BIGINT AS commit_version
FROM compounds
WHERE zinc_id NOT IN (SELECT zinc_id FROM compound_changes)
UNION ALL
SELECT zinc_id, smiles, mwt, logp, reactive, purchasable, tranche_name, sps, fraction_csp3, ring_count, ecfp,
       commit_version
FROM (SELECT DISTINCT ON (zinc_id) * FROM compound_changes ORDER BY commit_version DESC, change_id DESC)
WHERE change_type != 'delete'
