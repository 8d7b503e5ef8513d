"""Reading and writing the school tables: Parquet scans and delimited files."""
