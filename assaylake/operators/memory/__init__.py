"""Long-term user memory: write validation, table maintenance and search."""
