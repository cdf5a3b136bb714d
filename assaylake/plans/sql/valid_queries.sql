-- The searches with a proper bitstring.
SELECT query_id, coalesce(num_results, 5) AS k, try_cast(bitstring AS BIT) AS asked
FROM search_queries
WHERE length(bitstring) = 1024 AND regexp_full_match(bitstring, '[01]+')
