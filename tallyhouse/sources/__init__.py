"""Readers, writers and the Parquet tables that store job results."""
