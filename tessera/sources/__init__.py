"""Readers for flat files: fixed width, banners, ragged rows, file sets."""

from tessera.sources.text import (
    fixed_width_columns,
    read_file_set,
    read_numeric_table,
    read_ragged,
    read_with_banner,
)
from tessera.sources.sql import sql_over_tables
from tessera.sources.tables import table_inventory

__all__ = [
    "fixed_width_columns",
    "read_file_set",
    "read_numeric_table",
    "read_ragged",
    "read_with_banner",
    "sql_over_tables",
    "table_inventory",
]
