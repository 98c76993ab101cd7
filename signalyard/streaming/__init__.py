"""Structured Streaming versions of the landing, cleaning, mart, profiling
and alerting jobs.

Each job reads a folder of arriving Parquet files as a stream and commits
every micro-batch with ``foreachBatch``.  Writes are keyed by the batch id
(a replayed batch overwrites its own output) or are idempotent upserts, so a
restart from the checkpoint neither loses nor repeats rows.
"""
