-- The compounds whose fingerprint is a proper bit vector, with that vector as text and as bits.
SELECT *, bitstring::BIT AS bits
FROM (
    SELECT *, array_to_string(list_transform(ecfp, lambda x: if(x = 1, '1', '0')), '') AS bitstring
    FROM compounds
    WHERE len(ecfp) = 1024 AND len(list_filter(ecfp, lambda x: x IN (0, 1))) = 1024
)
