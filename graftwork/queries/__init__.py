"""Built-in queries: each takes a SparkSession and a folder of tables, and returns a DataFrame.

The folder may contain plain ``<table>.parquet`` tables, published snapshots, or both, and is never
modified. Queries that wrap a job, such as a load or a prune, are dry runs: they run the real job
on a fork in the shared scratch folder and return the output published there.
"""
