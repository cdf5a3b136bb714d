"""Similarity search over fingerprints, float vectors and text."""
