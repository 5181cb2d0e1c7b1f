"""I/O for CSV files, Parquet tables, databases and scratch storage."""
