"""Sources: typed scans of the shop tables and a parallel database extract."""

from rackline.sources.tables import (
    SchemaMismatch,
    ShopTables,
    check_schema,
    load_table,
    scan_receipt_lines,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "ShopTables",
    "check_schema",
    "load_table",
    "scan_receipt_lines",
    "table_path",
]
