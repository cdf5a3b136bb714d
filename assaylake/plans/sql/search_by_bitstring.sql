-- uses: valid_queries, usable_compounds
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, zinc_id))::INT AS rank,
       zinc_id, smiles, mwt, logp, purchasable, distance, NULL::VARCHAR AS error
FROM (SELECT *, bit_count(xor(asked, bits))::INT AS distance FROM valid_queries, usable_compounds)
QUALIFY rank <= k
UNION ALL BY NAME
SELECT query_id, 0 AS rank, 'Invalid bitstring: expected 1024 chars of 0/1, got ' || length(bitstring) || ' chars'
    AS error
FROM search_queries
WHERE bitstring IS NOT NULL AND query_id NOT IN (SELECT query_id FROM valid_queries)
