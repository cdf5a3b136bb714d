-- uses: usable_compounds
WITH fingerprints AS (
    SELECT bits, min(zinc_id) AS id, count(*) AS copies FROM usable_compounds WHERE bit_count(bits) > 0 GROUP BY bits
)
SELECT a.id AS left_id, b.id AS right_id, a.copies AS left_copies, b.copies AS right_copies,
       bit_count(a.bits & b.bits) / bit_count(a.bits | b.bits) AS tanimoto
FROM fingerprints a, fingerprints b
WHERE a.id < b.id AND 5 * bit_count(a.bits & b.bits) >= 4 * bit_count(a.bits | b.bits)
