"""Predefined jobs. Each takes ``(spark, source)`` and returns its result as a DataFrame.

``source`` is a directory of ``<table>.parquet`` inputs or a ``Shop``. Jobs that write tables also take ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql.py`` with an independent DuckDB SQL reference implementation for the tests.
"""
