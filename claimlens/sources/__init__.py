"""I/O for Parquet folders, the versioned warehouse, file streams and scratch storage."""
