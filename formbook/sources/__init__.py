"""Declared schemas and the Parquet directories that tables are read from and written to."""
