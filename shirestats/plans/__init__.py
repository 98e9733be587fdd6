"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame."""
