"""Data sources: full and paginated reads from Parquet directories, Spark tables and SQL databases."""
