"""Scalar column functions built from native Spark expressions."""
