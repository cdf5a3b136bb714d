"""Structured Streaming jobs that incrementally update stored tables.

Each job takes streaming DataFrames and returns a started query. By default the query processes all available data and
stops; with a `trigger_interval` such as `"1 minute"`, it keeps running. No job sets a watermark, so rows are processed
however late they arrive.
"""
