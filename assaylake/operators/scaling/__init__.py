"""Skew-resistant joins, windows and aggregations for data with hot keys."""
