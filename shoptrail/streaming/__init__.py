"""Structured Streaming jobs that incrementally update stored results as events arrive.

Events can arrive days late and must not be dropped, so no job sets a watermark. Small state
(hours, products, windows) lives in Spark's state store. State that grows with event volume lives
in Parquet tables partitioned by event day, and each batch reads only the data it can affect.
"""
