"""Built-in queries. Each takes ``(spark, data_dir)`` and runs on the full raw tables there.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``. Queries that can
be expressed in SQL have a reference statement of the same name in ``sql/``.
"""
