"""Table readers and writers: typed telemetry tables, logs, stores and feeds."""
