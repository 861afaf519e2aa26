"""Declared schemas, table readers and writers, and model storage."""

from tidewater.sources.tables import read_table, read_csv, write_table, read_stored

__all__ = ["read_table", "read_csv", "write_table", "read_stored"]
