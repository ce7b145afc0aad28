"""Reading and writing the booking tables."""

from skyledger.sources.tables import read_table, read_tables, scratch_folder, table_path

__all__ = ["read_table", "read_tables", "scratch_folder", "table_path"]
