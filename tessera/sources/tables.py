"""Table listing over a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import load_table

# The twelve raw inputs of the analytics jobs.
INPUT_TABLES = (
    "countries", "stations", "observations", "la_series", "la_values", "la_areas",
    "county_votes", "wages", "survey_layout", "survey_lines", "tweets", "code_answers",
)


def table_inventory(spark: SparkSession, data_dir: str,
                    tables: Sequence[str] = INPUT_TABLES) -> DataFrame:
    """One row per table: its name in lower case, row count and column count.

    Each count is a partial-then-final aggregate over its own scan; the union
    runs them as one job.
    """
    parts = []
    for name in tables:
        df = load_table(spark, data_dir, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name.lower()).alias("table_name"), "row_count",
                             F.lit(len(df.columns)).cast("int").alias("column_count")))
    return reduce(DataFrame.unionByName, parts)
