"""Predefined queries. Each takes a SparkSession and an `Export` folder and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir` and a new database for
any tables, so they can run at any time without affecting a production lake. Each module has a
matching `*_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
