"""Batch jobs.  Each job takes a SparkSession and the folder holding the input
tables, and returns its result as a DataFrame; most also expose a function over
DataFrames for reuse and testing."""
