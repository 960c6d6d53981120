"""Whole jobs: each takes a SparkSession and the folder holding the input
tables, and returns the result as a DataFrame."""
