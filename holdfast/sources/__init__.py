"""Readers and writers: Parquet, CSV, JDBC, versioned tables and the run store."""
