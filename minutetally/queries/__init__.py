"""Ready-to-run jobs over a directory of Parquet tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that write output use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it. Where a query can be
expressed in plain SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent, and the tests
compare the two results.
"""
