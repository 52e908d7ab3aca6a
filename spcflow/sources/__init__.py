"""Typed scans and writes of relational tables, document exports and text exports."""

from spcflow.sources.tables import read_table, scan_table, write_snapshot

__all__ = ["read_table", "scan_table", "write_snapshot"]
