"""Writers for partitioned Parquet tables, the catalog and intermediate results."""
