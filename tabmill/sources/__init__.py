"""Data sources and sinks: file directories, databases and versioned Parquet tables."""
