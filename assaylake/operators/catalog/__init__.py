"""Operators for building and updating the compound catalog and its search index."""
