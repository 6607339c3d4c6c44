"""Structured Streaming versions of the landing jobs.

Sources are Parquet folders read as file streams; every query keeps its
progress in a checkpoint folder, so a restart resumes after the last committed
micro-batch.  Sinks are written per micro-batch under the batch id with
overwrite, which makes a replayed batch idempotent: results are exactly once
across restarts.
"""
