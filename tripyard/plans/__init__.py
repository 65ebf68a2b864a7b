"""Named jobs and queries of the lakehouse.

Every public query function takes ``(spark, tables_dir, **params)``, where
``tables_dir`` holds the raw tables as ``<name>.parquet``, and returns a
DataFrame. Constants ending in ``_SQL`` state the same result in DuckDB SQL
over views named like the tables; the tests compare the two.
"""
