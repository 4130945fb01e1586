"""Streaming jobs that incrementally update stored tables.

These jobs must never drop late data, so they cannot use a watermark to bound Spark's state store.
They keep their state in partitioned tables instead: each micro-batch reads only the affected
partitions and appends only its own rows. Every job is idempotent, treating a duplicate row as a
no-op, so it is also safe to replay a micro-batch after a restart.
"""
