"""Writers and table lifecycle: namespaces, create-if-absent, append,
overwrite, replace-by-day, recreate, CSV and JDBC."""

from tripyard.sinks.tables import (
    append_table,
    ensure_namespace,
    ensure_table,
    overwrite_table,
    quote_name,
    recreate_table,
    replace_partitions,
    write_table,
)

__all__ = [
    "append_table",
    "ensure_namespace",
    "ensure_table",
    "overwrite_table",
    "quote_name",
    "recreate_table",
    "replace_partitions",
    "write_table",
]
