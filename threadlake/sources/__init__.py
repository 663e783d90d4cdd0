"""Readers for the export: Parquet tables, daily message files and paginated user files."""
