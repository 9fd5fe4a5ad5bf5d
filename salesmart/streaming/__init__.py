"""Structured Streaming versions of the load: delivered rows arrive as a stream of files."""

from salesmart.streaming.ingest import (
    StreamTables,
    clean_ingest_handler,
    daily_revenue_now,
    file_counters_handler,
    file_counters_now,
    late_rows_handler,
    late_rows_now,
    read_deliveries_stream,
    run_stream,
)

__all__ = [
    "StreamTables",
    "clean_ingest_handler",
    "daily_revenue_now",
    "file_counters_handler",
    "file_counters_now",
    "late_rows_handler",
    "late_rows_now",
    "read_deliveries_stream",
    "run_stream",
]
