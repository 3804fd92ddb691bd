"""Readers and writers: Parquet tables by name, JDBC, versioned snapshot tables."""

from parityflow.sources.tables import SCHEMAS, read_table, table_path
from parityflow.sources.snapshots import SnapshotTable

__all__ = ["SCHEMAS", "SnapshotTable", "read_table", "table_path"]
