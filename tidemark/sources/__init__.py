"""Readers and writers at the edges of a load."""

from tidemark.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
