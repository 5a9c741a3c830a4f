"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive months late and must not be dropped, so no stream sets a watermark. Unbounded
state is kept in the stored tables, and each batch reads only the partitions it needs.
"""
