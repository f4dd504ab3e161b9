"""Predefined queries over a directory of raw tables.

Every query takes a SparkSession and the data directory, and returns a DataFrame. Queries that run a
full job give it a new output directory under ``spark.checkpoint.dir`` and return the job's output.
The ``*_sql`` modules provide reference implementations in DuckDB SQL; the tests compare the two.
"""
