SELECT * EXCLUDE (ecfp), len(ecfp)::INT AS width FROM compounds ORDER BY zinc_id LIMIT 5
