-- uses: search_by_bitstring
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY start_date DESC NULLS LAST, trial_id))::INT AS rank,
       zinc_id, distance, trial_id, phase, indication, start_date
FROM (SELECT query_id, zinc_id, distance FROM search_by_bitstring) JOIN trials USING (zinc_id)
QUALIFY rank <= 5
