"""Predefined jobs over a directory of the standard tables; each takes ``(spark, data_dir)``.

Jobs that write output use a new directory under ``spark.checkpoint.dir``. Where a result can be expressed
in SQL, a constant next to the query holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
