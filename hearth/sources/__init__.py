"""Sources and sinks: stored tables, monthly CSV exports, the landing-folder catalog and ingest."""

from hearth.sources.tables import (
    file_month_catalog,
    normalise_missing,
    read_sales,
    read_table,
    table_path,
    with_file_month,
)

__all__ = [
    "normalise_missing",
    "read_sales",
    "read_table",
    "table_path",
    "with_file_month",
]
