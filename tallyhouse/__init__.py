"""Compute seller balances from a marketplace's event ledger with Apache Spark."""

__version__ = "0.1.0"
