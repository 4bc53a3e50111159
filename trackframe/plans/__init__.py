"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the catalogue
tables from ``data_dir`` and returns one result DataFrame.

Some jobs carry a DuckDB SQL statement (a ``*_SQL`` constant) stating the same
result over views named after the tables; the test-suite checks the jobs
against them.
"""
