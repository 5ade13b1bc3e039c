"""Data sources and sinks: table definitions, CSV and Parquet I/O, and versioned tables."""
