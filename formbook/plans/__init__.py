"""Batch jobs that read tables from an input root and write tables to an output root."""
