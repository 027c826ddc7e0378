"""Table locations and write operations, built on Spark's native readers and writers."""
