"""Readers and writers: raw tables, CSV folders, landing folders, the warehouse."""

from starmart.sources.raw import RawTables, read_raw_table, read_raw_tables

__all__ = ["RawTables", "read_raw_table", "read_raw_tables"]
