"""I/O for input tables, partitioned Parquet tables, releases and scratch storage."""
