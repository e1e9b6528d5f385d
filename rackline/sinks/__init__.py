"""Sinks: appends, upserts, versioned publishes and report exports."""

from rackline.sinks.export import export_csv, export_json_lines, export_file_name
from rackline.sinks.tables import append, bulk_append, insert_select, publish, read_published, upsert

__all__ = [
    "append",
    "bulk_append",
    "export_csv",
    "export_file_name",
    "export_json_lines",
    "insert_select",
    "publish",
    "read_published",
    "upsert",
]
