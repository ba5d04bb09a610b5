"""Built-in queries over a directory of raw tables, grouped by topic.

Each takes a SparkSession and the data directory, and returns a DataFrame. Queries that write tables accept an optional
``output_dir``; by default they write to a temporary directory that lasts for the lifetime of the application.
"""
