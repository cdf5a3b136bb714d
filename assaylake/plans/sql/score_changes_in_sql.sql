-- uses: distinct_changes, usable_compounds
SELECT change_id, zinc_id, c.bitstring, c.bitstring IS NOT NULL AS usable,
       bit_count(xor(c.bits, u.bits))::INT AS hamming,
       bit_count(c.bits & u.bits) / greatest(bit_count(c.bits | u.bits), 1) AS tanimoto
FROM distinct_changes c LEFT JOIN usable_compounds u USING (zinc_id)
WHERE change_type != 'delete' AND zinc_id IN (SELECT zinc_id FROM compounds)
