"""Nearest neighbours on the globe."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import write_table

EARTH_METRES = 6_371_000
ROUNDING = 1  # metres


def great_circle_metres(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance of two points, given in degrees, in whole metres."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    half = (F.pow(F.sin((lat_a - lat_b) / 2), F.lit(2))
            + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_a - lon_b) / 2), F.lit(2)))
    return F.round(2 * EARTH_METRES * F.asin(F.least(F.lit(1.0), F.sqrt(half))))


def nearest(points: DataFrame, key: str, k: int, path: str, first_metres: float = 64_000) -> DataFrame:
    """The ``k`` nearest other points of each point (ties: smaller key), or all
    others if there are fewer: ``key``, ``other`` and the distance in ``metres``.

    ``points`` has a unique ``key``, ``latitude`` and ``longitude``. The globe is
    cut into cubes with an edge as long as the search reaches, so a place finds
    all that is within reach in its own cube and the 26 around it. Places with
    too few neighbours in reach search again four times as far. However many points
    share one place, only the ``k + 1`` smallest keys can be neighbours of
    others. Each search is written below ``path``.
    """
    by_key = Window.partitionBy("latitude", "longitude").orderBy(key)
    kept = points.select(key, "latitude", "longitude").withColumn("_nth", F.row_number().over(by_key)).where(
        F.col("_nth") <= k + 1)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = write_table(kept.groupBy("latitude", "longitude").agg(F.collect_list(key).alias("keys")).withColumns(
        {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}), f"{path}/places")

    reach, found, waiting = first_metres, None, places
    while found is None or not waiting.isEmpty():
        whole_globe = reach >= math.pi * EARTH_METRES
        edge = 4.0 if whole_globe else 2 * math.sin(reach / EARTH_METRES / 2)
        cube = [F.floor(F.col(axis) / edge) for axis in "xyz"]
        asking = waiting.select("latitude", "longitude", *cube_columns(cube))
        for axis in "xyz":
            asking = asking.withColumn(f"_{axis}", F.explode(F.sequence(F.col(f"_{axis}") - 1, F.col(f"_{axis}") + 1)))
        there = places.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "keys", *cube_columns(cube))
        metres = great_circle_metres(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
        pairs = asking.join(there, ["_x", "_y", "_z"]).select(
            "latitude", "longitude", metres.alias("metres"), F.explode("keys").alias("other"))
        if not whole_globe:
            pairs = pairs.where(F.col("metres") < reach - ROUNDING)
        rank = F.row_number().over(Window.partitionBy("latitude", "longitude").orderBy("metres", "other"))
        best = pairs.withColumn("_nth", rank).where(F.col("_nth") <= k + 1).groupBy("latitude", "longitude").agg(
            F.sort_array(F.collect_list(F.struct("metres", "other"))).alias("near"))
        if not whole_globe:
            best = best.where(F.size("near") == k + 1)
        best = write_table(best, f"{path}/{reach:.0f}")
        found = best if found is None else found.unionByName(best)
        waiting = waiting.join(best, ["latitude", "longitude"], "left_anti")
        reach *= 4
        if whole_globe:
            break
    others = F.slice(F.filter("near", lambda n: n["other"] != F.col(key)), 1, k)
    return points.select(key, "latitude", "longitude").join(found, ["latitude", "longitude"]).select(
        key, F.inline(others)).select(key, "other", "metres")


def cube_columns(cube: list[Column]) -> list[Column]:
    return [c.alias(f"_{axis}") for c, axis in zip(cube, "xyz")]
