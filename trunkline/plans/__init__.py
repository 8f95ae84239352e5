"""End-to-end jobs over a folder of landed tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame.  Where a job's result
can be stated in SQL, the module carries that statement as a constant
(``*_SQL``) written for DuckDB over the same tables; the test suite runs both
and compares.
"""
