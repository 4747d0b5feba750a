"""Table readers, declared schemas, text parsing and sinks."""

from monthend.sources.tables import (
    read_jdbc,
    read_table,
    read_sales_records,
    SALES_RECORDS_SCHEMA,
)
from monthend.sources.text import parse_gross_lines, read_locale_csv, GROSS_HEADER
from monthend.sources.sinks import (
    export_csv,
    read_csv_export,
    refresh_table,
    replace_partition,
    replace_partitions,
    append_rows,
    snapshot,
    write_report,
    stamp_load,
    append_changes,
    by_month,
    compact_changes,
    read_latest,
    read_refreshed,
    read_written,
    written_or_none,
)

__all__ = [
    "read_jdbc",
    "read_table",
    "read_sales_records",
    "SALES_RECORDS_SCHEMA",
    "parse_gross_lines",
    "read_locale_csv",
    "GROSS_HEADER",
    "export_csv",
    "read_csv_export",
    "refresh_table",
    "replace_partition",
    "replace_partitions",
    "append_rows",
    "snapshot",
    "write_report",
    "stamp_load",
    "append_changes",
    "by_month",
    "compact_changes",
    "read_latest",
    "read_refreshed",
    "read_written",
    "written_or_none",
]
