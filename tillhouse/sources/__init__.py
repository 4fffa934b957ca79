"""Data sources and sinks: message topics and day-partitioned tables."""
