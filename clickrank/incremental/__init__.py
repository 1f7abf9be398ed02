"""Persisted tables that are updated incrementally, one batch (delivery) of log rows at a time.

Each table provides ``merge(df, batch_id)`` and ``read()``. Merges are idempotent, so an interrupted
merge is safe to retry and a stream can use ``merge`` as an exactly-once sink. A table supports one
writer at a time, which must retry an interrupted merge before starting the next batch.
"""
