"""DataFrame operators: ingest, measures, totals, roll-ups, series, control."""
