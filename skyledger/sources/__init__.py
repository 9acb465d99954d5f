"""Readers and writers: raw feeds, CSV files, the versioned table store, JDBC."""
