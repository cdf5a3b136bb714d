-- uses: usable_compounds
SELECT zinc_id, bitstring, bit_count(bits)::INT AS on_bits FROM compounds LEFT JOIN usable_compounds USING (zinc_id)
