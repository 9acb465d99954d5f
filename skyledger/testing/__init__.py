"""Helpers for checking jobs: run independent SQL in DuckDB and compare result sets."""
