"""Column expressions for strings, type parsing and timestamps, implemented with built-in Spark functions only."""
