"""Structured Streaming jobs that update tables incrementally as an export arrives.

Exports arrive out of order and up to months late, and no row may be dropped, so no job uses a
watermark. Count aggregations have small state and use Spark's state store. Jobs that need
per-message state keep it in Parquet and read only the part that each micro-batch affects.
"""
