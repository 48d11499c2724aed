"""Entry points for every job: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each one reads the raw tables in ``data_dir``, runs a job with its standard parameters and returns
the result. Jobs that write tables use a new folder under ``spark.checkpoint.dir``. Each module has
a matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
