"""Predefined plans: functions of ``(spark, data_dir)`` that run one job on a directory of tables.

Each plan sets the configuration, reads the tables and calls the library. Any files are written to a
new directory under ``spark.checkpoint.dir``. The ``*_SQL`` constant after each plan is a DuckDB
reference query that shares no logic with the Spark code; the tests compare their results.
"""
