"""Schemas, raw readers and writers."""

from cardspend.sources.raw import RawTables, raw_tables, read_raw, table_path

__all__ = [
    "RawTables",
    "raw_tables",
    "read_raw",
    "table_path",
]
