"""Effects of years in panels whose members come and go."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import write_table

PRECISION = 1e-12


def year_effects(df: DataFrame, group: Sequence[str], year: str, value: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Least-squares fit of ``value`` as a level of its group plus an effect of
    its year. Returns (groups, effects).

    ``groups`` has one row per group with its ``years``: (year, n, mean). It is
    written to ``path``. ``effects`` has the ``effect`` of each year less that of
    the first; years that no chain of groups links to the first are left out.

    The levels drop out of the equations, which leaves one unknown per year.
    Conjugate gradients solve them; each step is one pass over ``groups`` that
    sums up per year before it shuffles. The driver holds a few numbers per year.
    """
    per_year = df.groupBy(*group, F.col(year).alias("year")).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"))
    groups = write_table(per_year.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct("year", "n", "mean"))).alias("years")), path)
    linked = _linked_to_first(groups)
    effects = dict.fromkeys(linked[:1], 0.0)
    unknown = linked[1:]
    if unknown:
        first = linked[0]

        def pull(x: np.ndarray) -> np.ndarray:
            at = np.zeros(unknown[-1] - first + 1)
            at[np.array(unknown) - first] = x
            known = F.lit(at)
            return _excess(groups, lambda y: F.coalesce(F.get(known, y["year"] - first), F.lit(0.0)), unknown)

        weights = groups.select(F.inline("years")).groupBy("year").agg(F.sum("n").alias("n")).collect()
        scale = {r["year"]: float(r["n"]) for r in weights}
        solved = _conjugate_gradients(pull, _excess(groups, lambda y: y["mean"], unknown),
                                      np.array([scale[y] for y in unknown]))
        effects |= dict(zip(unknown, map(float, solved)))
    return groups, df.sparkSession.createDataFrame(list(effects.items()), "year int, effect double")


def _excess(groups: DataFrame, of: Callable[[Column], Column], years: Sequence[int]) -> np.ndarray:
    """Per year, the sum over all rows of a quantity less its group's mean."""
    total = F.aggregate("years", F.lit(0.0), lambda a, y: a + y["n"] * of(y))
    rows = F.aggregate("years", F.lit(0).cast("long"), lambda a, y: a + y["n"])
    parts = groups.withColumn("_mean", total / rows).select(F.inline(F.transform(
        "years", lambda y: F.struct(y["year"].alias("year"), (y["n"] * (of(y) - F.col("_mean"))).alias("excess")))))
    found = {r["year"]: r["excess"] for r in parts.groupBy("year").agg(F.sum("excess").alias("excess")).collect()}
    return np.array([found[y] for y in years])


def _linked_to_first(groups: DataFrame) -> list[int]:
    """The first year and all that a chain of groups links to it, in order.
    There are at most as many links as pairs of years."""
    links = groups.select(F.col("years")[0]["year"].alias("a"), F.explode("years.year").alias("b")).distinct().collect()
    near: dict[int, set[int]] = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    reached: set[int] = set()
    waiting = [min(near)] if near else []
    while waiting:
        year = waiting.pop()
        if year not in reached:
            reached.add(year)
            waiting.extend(near[year] - reached)
    return sorted(reached)


def _conjugate_gradients(pull: Callable[[np.ndarray], np.ndarray], target: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Solve ``pull(x) = target`` for a positive definite ``pull`` whose diagonal
    is near ``scale``."""
    x, rest = np.zeros_like(target), target.copy()
    goal = PRECISION * np.linalg.norm(target)
    step = rest / scale
    size = rest @ step
    for _ in range(3 * len(target) + 10):
        if np.linalg.norm(rest) <= goal:
            return x
        pulled = pull(step)
        length = size / (step @ pulled)
        x, rest = x + length * step, rest - length * pulled
        eased = rest / scale
        size, old = rest @ eased, size
        step = eased + size / old * step
    raise ArithmeticError("the year effects did not converge")
