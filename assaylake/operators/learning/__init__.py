"""Spark MLlib models that predict values missing from the tables."""
