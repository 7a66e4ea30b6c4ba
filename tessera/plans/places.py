"""Places on a map, from the coordinates of postcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import load_table


def postcode_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """``state``, ``county`` (the name alone) and the mean ``latitude`` and
    ``longitude`` of the county's postcodes, each weighing one. Postcodes that
    lack a coordinate or lie in no county don't count."""
    codes = load_table(spark, data_dir, "lookups").where(
        (F.col("kind") == "postcode") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("state").isNotNull() & F.col("county").isNotNull()).dropDuplicates(["code"])
    return codes.groupBy(F.trim("state").alias("state"), F.trim("county").alias("county")).agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
