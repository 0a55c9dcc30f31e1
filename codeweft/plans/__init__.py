"""Named queries: each takes a SparkSession and a data directory and returns a DataFrame.

A plan reads the input tables, calls the operator or job, and selects the output columns. Jobs
that write output are given a scratch directory; call the job directly to persist its output.
"""
