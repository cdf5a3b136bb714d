"""Column expressions: fingerprints, JSON, text and time."""
