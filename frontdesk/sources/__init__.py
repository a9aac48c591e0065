"""Readers and writers: typed Parquet scans, JSON request bodies, JDBC snapshots and snapshot sinks."""
