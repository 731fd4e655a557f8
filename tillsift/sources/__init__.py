"""Data sources and sinks: CSV files, temporary snapshots and the warehouse."""
