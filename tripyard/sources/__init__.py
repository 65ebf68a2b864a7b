"""Readers: raw source tables, landed day folders, CSV, catalog tables, JDBC."""

from tripyard.sources.files import (
    day_folder,
    generate_range,
    path_exists,
    read_csv_raw,
    read_csv_typed,
    read_day_range,
    read_table,
)
from tripyard.sources.listing import list_source_days, source_folder
from tripyard.sources.tables import SourceTables, read_source_table

__all__ = [
    "SourceTables",
    "day_folder",
    "generate_range",
    "list_source_days",
    "path_exists",
    "read_csv_raw",
    "read_csv_typed",
    "read_day_range",
    "read_source_table",
    "read_table",
    "source_folder",
]
