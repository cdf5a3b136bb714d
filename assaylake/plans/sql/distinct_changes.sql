-- Each change once. Its fingerprint is given as text and as bits if it is a proper bit vector.
SELECT *, bitstring::BIT AS bits
FROM (
    SELECT DISTINCT ON (change_id) *,
           if(len(ecfp) = 1024 AND len(list_filter(ecfp, lambda x: x IN (0, 1))) = 1024,
              array_to_string(list_transform(ecfp, lambda x: if(x = 1, '1', '0')), ''), NULL) AS bitstring
    FROM compound_changes
)
