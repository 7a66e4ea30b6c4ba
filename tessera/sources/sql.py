"""SQL over named DataFrames."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def sql_over_tables(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """The result of one SELECT statement that refers to the given DataFrames
    by name.

    The names hold for this statement alone. It becomes a subquery below common
    table expressions of these names, which stand before any table or view that
    the caller has. The views behind them have names of their own and are
    dropped as soon as the statement is analysed. Anything but a query is a
    syntax error.
    """
    views = {name: f"statement_{uuid.uuid4().hex}" for name in tables}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(views[name])
        named = ", ".join(f"`{name}` AS (SELECT * FROM {view})" for name, view in views.items())
        statement = text.strip().rstrip(";")
        return spark.sql(f"{f'WITH {named} ' if named else ''}SELECT * FROM (\n{statement}\n)")
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
