"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Reports read an input directory or the output directory of a refresh, and return monetary values as
doubles. The queries in `loads` run a job on an input directory and return its output.
"""
