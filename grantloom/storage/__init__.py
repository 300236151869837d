"""Intermediate and output tables, stored as Parquet directories on storage shared by all executors."""
