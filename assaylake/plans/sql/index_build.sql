-- uses: usable_compounds
SELECT * EXCLUDE (ecfp, bits) FROM usable_compounds
