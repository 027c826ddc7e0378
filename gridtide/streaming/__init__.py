"""Structured Streaming jobs that keep the lake's tables up to date.

Each job takes a streaming DataFrame and a lake, and returns the started query. Data can arrive
weeks late and must not be dropped, so there are no watermarks by default. Unbounded state is kept
in day-partitioned tables, where old partitions are only accessed when late data arrives for them.
"""
