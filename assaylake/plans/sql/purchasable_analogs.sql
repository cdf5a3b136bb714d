-- uses: usable_compounds
SELECT DISTINCT ON (w.zinc_id) w.zinc_id, s.zinc_id AS analog_id, s.smiles AS analog_smiles,
       bit_count(w.bits & s.bits) / bit_count(w.bits | s.bits) AS tanimoto
FROM (FROM usable_compounds WHERE purchasable = 'withdrawn' AND bit_count(bits) > 0) w
LEFT JOIN (FROM usable_compounds WHERE purchasable = 'for-sale') s
    ON 5 * bit_count(w.bits & s.bits) >= 4 * bit_count(w.bits | s.bits)
ORDER BY tanimoto DESC, analog_id
