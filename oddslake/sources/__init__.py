"""Data I/O: table definitions, the Parquet store, and decoding of raw JSON."""
