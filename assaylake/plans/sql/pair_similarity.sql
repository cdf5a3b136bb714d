-- uses: usable_compounds
SELECT trial_id, t.zinc_id, comparator_zinc_id, bit_count(xor(a.bits, b.bits))::INT AS hamming,
       bit_count(a.bits & b.bits) / greatest(bit_count(a.bits | b.bits), 1) AS tanimoto,
       bit_count(a.bits & b.bits) / sqrt(greatest(bit_count(a.bits) * bit_count(b.bits), 1)) AS cosine
FROM trials t
LEFT JOIN usable_compounds a ON a.zinc_id = t.zinc_id
LEFT JOIN usable_compounds b ON b.zinc_id = t.comparator_zinc_id
WHERE t.zinc_id IS NOT NULL AND comparator_zinc_id IS NOT NULL
