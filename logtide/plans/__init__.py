"""End-to-end jobs that combine sources, operators and stored tables.

A job takes ``(spark, data_dir)`` and runs on a folder of archived tables (see ``logtide.sources.archive``).
Jobs that write data also take an ``output`` folder, which defaults to a new one under
``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB reference queries for the matching job module.
"""
