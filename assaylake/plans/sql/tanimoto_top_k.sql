-- uses: valid_queries, usable_compounds
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY tanimoto DESC, zinc_id))::INT AS rank,
       zinc_id, smiles, mwt, logp, purchasable, tanimoto
FROM (
    SELECT *, bit_count(asked & bits) / greatest(bit_count(asked | bits), 1) AS tanimoto
    FROM valid_queries, usable_compounds
)
QUALIFY rank <= k
