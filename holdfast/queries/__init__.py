"""Predefined queries over a folder of retention tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
outputs to a new folder under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent.
The library never executes this reference SQL; the tests compare each query's result against it.
"""
