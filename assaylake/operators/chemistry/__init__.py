"""Parse SMILES into molecular graphs and compute descriptors and fingerprints, entirely in Spark SQL."""
