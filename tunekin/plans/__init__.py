"""End-to-end jobs. Each takes a SparkSession and the directory of input tables, and returns its result.

Jobs that write tables store them under `output`, which defaults to a new subdirectory of the cluster's
checkpoint directory. The `*_sql` modules contain unoptimised DuckDB SQL reference queries, which the
tests use to verify each job's output.
"""
