"""Column-level helpers: local time, blocks, payload decoding."""
