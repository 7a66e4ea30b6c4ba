"""Listing of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import INPUT_TABLES
from tessera.sources.tables import table_inventory as list_tables


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input table with its row and column counts."""
    return list_tables(spark, data_dir, INPUT_TABLES)


# DuckDB statement over the raw tables (views under their names) that states
# what the listing returns.
TABLE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) AS column_count"
    for t in INPUT_TABLES)

ORACLE_SQL = {"table_inventory": TABLE_INVENTORY_SQL}
