"""Structured Streaming jobs that incrementally update stored tables as source data arrives.

No job sets a watermark: data can arrive weeks late and must still be included, so that results do not
depend on arrival order. State lives in Spark's RocksDB state store, with at most one row per result row.
"""
