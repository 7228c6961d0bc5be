"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

They run the library's jobs and reports on a data folder with standard parameters. Queries that
write data use a new scratch namespace and return the stored result.
"""
