"""Structured Streaming jobs that incrementally update Parquet tables as feed files arrive."""
