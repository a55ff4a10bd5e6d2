"""Structured Streaming jobs that incrementally update warehouse tables.

Records may be redelivered or arrive days late, and must still be counted exactly once. A watermark would drop late
records, and without one Spark's state store would retain every offset indefinitely. These jobs therefore keep their
state in the tables: each micro-batch reads only the affected partitions, and every write is idempotent.
"""
