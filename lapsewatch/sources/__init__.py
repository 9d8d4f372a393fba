"""Reading session shards and tables, and the versioned table store."""

from lapsewatch.sources.tables import read_sessions, read_table, table_path

__all__ = ["read_sessions", "read_table", "table_path"]
