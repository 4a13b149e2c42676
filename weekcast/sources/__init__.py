"""Sources: parquet tables of a landing folder, nested JSON documents."""

from weekcast.sources.tables import read_table, require_columns

__all__ = ["read_table", "require_columns"]
