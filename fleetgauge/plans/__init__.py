"""Predefined queries over a directory of Parquet tables, each called as ``query(spark, data_dir)``.

Queries never modify ``data_dir``. All writes go to a new scratch directory.

If a result can be expressed in SQL, a constant named after the query (``RECENT_ANOMALIES_SQL`` for
``recent_anomalies``) holds a DuckDB reference implementation, written for clarity rather than
scale. The tests compare each query against its reference SQL.
"""
