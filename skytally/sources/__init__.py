"""Data sources and sinks: Parquet tables, databases and the weather API."""
