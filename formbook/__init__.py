"""Formbook: American-football feature tables, models and betting backtests on Apache Spark."""

__version__ = "0.1.0"
