"""Data sources and sinks: input tables, delivered files, reports, snapshots and the store."""
