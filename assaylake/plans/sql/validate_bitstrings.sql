-- uses: search_arguments
SELECT request_id, seq, position, valid, length(argument)::INT AS n_chars,
       if(valid, NULL, 'Invalid bitstring: expected 1024 chars of 0/1, got ' || n_chars || ' chars') AS error
FROM search_arguments
