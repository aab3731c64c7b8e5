"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write data also take `output`, which defaults to a scratch directory. A `.sql` file next
to a job is an independent DuckDB reference implementation; the tests compare the two results.
"""
