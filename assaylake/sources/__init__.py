"""Utilities for reading input tables and persisting results and intermediate data to shared storage."""
