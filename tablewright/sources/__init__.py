"""Table readers and writers."""

from tablewright.sources.io import (
    create_table, read_table, scan_csv, scan_parquet, scan_sheets, scan_table, scan_text,
    sink_csv, sink_parquet, table_path, union_tagged,
)

__all__ = [
    "create_table", "read_table", "scan_csv", "scan_parquet", "scan_sheets", "scan_table",
    "scan_text", "sink_csv", "sink_parquet", "table_path", "union_tagged",
]
