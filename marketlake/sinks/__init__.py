"""Writers for the managed Parquet tables: partition replace, keyed merge, compaction."""
