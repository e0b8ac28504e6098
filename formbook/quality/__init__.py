"""Data quality reports on the raw data: profiles, integrity checks and size estimates."""
