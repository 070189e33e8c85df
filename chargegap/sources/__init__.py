"""Schemas, readers for landed files and parquet tables, and table sinks."""
