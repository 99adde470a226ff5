"""Data I/O: table schemas, Parquet and CSV readers, and warehouse storage."""
