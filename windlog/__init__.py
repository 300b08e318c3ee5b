"""windlog: service-log monitoring on Spark.

Parses raw JSON log records, counts requests and errors per service in
event-time windows (batch or Structured Streaming), keeps every stored count
revision while reading only the current one, builds graded dashboard series,
live statistics and a recent-events feed, archives raw logs as a JSON lake
table, and generates reproducible log tables at any size.
"""

__all__ = ["config", "schemas", "session"]
