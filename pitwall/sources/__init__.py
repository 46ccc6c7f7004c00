"""Readers for the six input tables and the check of their required columns."""

from pitwall.sources.tables import (
    Tables,
    ensure_required_columns,
    read_csv_table,
    read_table,
    read_tables,
    required_columns_check,
    table_schema,
)

__all__ = [
    "Tables",
    "ensure_required_columns",
    "read_csv_table",
    "read_table",
    "read_tables",
    "required_columns_check",
    "table_schema",
]
