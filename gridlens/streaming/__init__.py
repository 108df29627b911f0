"""Structured Streaming jobs: loggers, live snapshot, day totals, roll-ups, charge control."""
