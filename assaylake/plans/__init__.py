"""Prebuilt jobs. Each takes a SparkSession and a directory of input tables, and returns its result as a DataFrame.

Jobs that persist tables also take `warehouse`, the directory to write them to. Rerunning a job with the same directory
resumes from the existing state. If it is omitted, the job starts with empty state in the shared scratch directory.
"""
