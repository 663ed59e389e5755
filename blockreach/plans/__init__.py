"""Predefined queries over a warehouse directory.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that persist tables or
files write to ``output``, by default a new directory under ``spark.checkpoint.dir``, and return the
data read back. Rerunning with the same directory overwrites it or resumes the previous run. Each
module has a ``*_sql`` counterpart with equivalent DuckDB reference queries for the tests.
"""
