"""Predefined jobs and reports, each a function ``(spark, sf_dir) -> DataFrame``.

``sf_dir`` is a directory containing the Parquet tables ``labelled_log``, ``scoring_log`` and
``target_templates``. Queries that write tables use a new directory under ``spark.checkpoint.dir``.
Queries that train a model use the reduced round count in ``settings.SHORT_RUN``.

Queries expressible in plain SQL have a DuckDB reference implementation in an adjacent
``<QUERY>_SQL`` constant, and the tests compare the two results.
"""
