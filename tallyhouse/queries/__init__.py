"""Predefined queries: each takes a SparkSession and a directory of the standard tables and returns a DataFrame.

The input directory is never modified. A query that runs a job uses a new scratch location in the shared
directory, copies any table that the job modifies, and returns the job's output from that location.
"""
