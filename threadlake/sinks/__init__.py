"""Writers for Parquet datasets, versioned tables with atomic commits, and catalog entries."""
