"""Structured Streaming jobs.

No job uses a watermark, because late rows must never be dropped. Low-cardinality aggregates use
Spark's state store. Per-recommendation state is stored in partitioned tables instead, and each
micro-batch reads only the partitions it affects. All sinks are idempotent, so restarting a job
from its checkpoint neither loses nor duplicates rows.
"""
