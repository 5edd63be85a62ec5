"""Schema definitions, readers for Parquet, CSV and catalog tables, and restart-safe writers."""
