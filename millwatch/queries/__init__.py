"""Predefined queries over a dataset folder, each a function of ``(spark, data_dir)``.

A query only loads its tables and calls the operators and jobs. Queries that write tables use a
new folder under ``spark.checkpoint.dir``. Report times are keyword arguments whose defaults suit
data recorded on 2025-12-31 and 2026-01-01.

The ``*_SQL`` constant next to a query is its DuckDB reference implementation and is not designed
to scale. The tests compare the two results.
"""
