"""Sinks: the day-partitioned warehouse, keyed tables and the raw archive."""
