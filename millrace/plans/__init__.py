"""End-to-end jobs over a directory of input tables.

A job is a function ``(spark, data_dir, ...)`` that returns its main result as a DataFrame. Jobs
that also write tables or reports take an ``output_dir``, which defaults to a scratch directory.
Where a job's result can be expressed in SQL, the matching ``*_sql`` module provides a DuckDB
reference query, and the tests compare the two.
"""

JOB_MODULES = (
    "ingest",
    "web",
    "web_suite",
    "keyvalue",
    "streams",
    "preparation",
    "linear_models",
    "tree_models",
    "recommendation",
    "clustering",
    "mining",
    "statistics",
    "matrices",
    "generation",
    "logs",
    "trials",
)
