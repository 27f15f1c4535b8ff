"""Readers and writers: landed tables, raw CSV lines, raw JSON pages, snapshots, catalog."""
from skyledger.sources.tables import read_table

__all__ = [ "read_table"]
