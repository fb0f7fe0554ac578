"""Predefined queries over a folder of tables. Each takes `(spark, tables)` and returns a DataFrame.

Queries run the jobs with their standard settings. Job output is written to a new folder under
`spark.checkpoint.dir`. The `*_sql` modules provide equivalent DuckDB SQL as a reference for the tests.
"""
