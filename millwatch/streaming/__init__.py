"""Structured Streaming jobs. Each resumes from its checkpoint without data loss or duplicates.

Spark's state store is used where state is naturally bounded: one row per machine, or the hourly
windows that are still open. Jobs that must accept arbitrarily late data would need unbounded
state, so they look up history in their own hour-partitioned tables instead.
"""
