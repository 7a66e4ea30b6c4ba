"""Relational operators built from Spark's own joins, aggregates and windows.

Each one is written so that its plan still holds when one key carries a
large share of the rows: reductions are aggregates with a map-side partial
step, and no window runs over a whole fact table without a partition key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str] = (), smallest: bool = False) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (then payload),
    or the smallest with ``smallest=True``.

    The maximum of a struct compares its fields left to right, so this is an
    aggregate with a partial step before the shuffle; a key repeated many
    times is reduced on the map side instead of landing whole in one task.
    """
    fields = list(order) + [c for c in payload if c not in order]
    pick = F.min if smallest else F.max
    best = pick(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col("_best")[c].alias(c) for c in fields]))


def rows_at_max(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Every row whose ``value`` equals the maximum (per ``by``), ties kept.

    The maximum is a small aggregate; the rows are found by an equi-join on
    the group and the value, which Spark can broadcast when the aggregate is
    small.
    """
    top = df.groupBy(*by).agg(F.max(value).alias(value))
    return df.join(top, [*by, value])


def competition_rank(df: DataFrame, value: str, name: str = "rank",
                     descending: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Add rank() over ``value`` (1 = best; equal values share the lowest rank).

    Instead of a window over every row, rows are counted per distinct value,
    running totals are taken over those counts, and the ranks are joined back
    on the value. Only the distinct values pass through the window.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w = (Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order))
    w = w.rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*by, value,
                          (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(name))
    cond = [df[c].eqNullSafe(ranks[c]) for c in [*by, value]]
    return df.join(ranks, cond).select(df["*"], ranks[name])


def top_ranked(df: DataFrame, value: str, keep: int, name: str = "rank") -> DataFrame:
    """Rows whose competition rank by ``value`` (descending) is at most ``keep``.

    The ``keep``-th largest value is found with a bounded top-k; every row at
    or above it survives, so all ties at the cut are kept, and the survivors
    are ranked.
    """
    cut = (df.where(F.col(value).isNotNull()).select(value)
           .orderBy(F.col(value).desc()).limit(keep)
           .agg(F.min(value)))
    kept = df.where(F.col(value) >= cut.scalar())
    return competition_rank(kept, value, name=name)


def first_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def present_in_all(df: DataFrame, entity: str, period: str) -> DataFrame:
    """Entities seen in every period that occurs anywhere in ``df``.

    The number of periods is a scalar subquery; the entities are those whose
    distinct-period count reaches it. No chain of intersections is needed.
    """
    pairs = df.select(entity, period).where(F.col(period).isNotNull()).distinct()
    total = pairs.agg(F.count_distinct(period)).scalar()
    per = pairs.groupBy(entity).agg(F.count(F.lit(1)).alias("_periods"))
    return per.where(F.col("_periods") == total).select(entity, F.col("_periods").cast("int").alias("periods"))


def histogram(df: DataFrame, value: str, lo: float, step: float, bins: int,
              facets: Sequence[str] = ()) -> DataFrame:
    """Counts on equal-width bins ``lo + i * step``, empty bins kept.

    Bin b holds lo_b <= v < hi_b; the last bin also holds its top edge and
    values outside [lo, top] are dropped. With ``facets`` there is one
    histogram per facet combination present in ``df``; the bin grid for each
    is generated with ``sequence`` and ``explode``, not a cross join.
    """
    v = F.col(value)
    top = lo + step * bins
    guess = F.floor((v - F.lit(lo)) / F.lit(step)).cast("int")
    b = (F.when(v < F.lit(lo) + guess.cast("double") * F.lit(step), guess - 1)
         .when(v >= F.lit(lo) + (guess + 1).cast("double") * F.lit(step), guess + 1)
         .otherwise(guess))
    b = F.when(v == F.lit(top), F.lit(bins - 1)).otherwise(b)
    inside = v.isNotNull() & (v >= F.lit(lo)) & (v <= F.lit(top))
    # One pass: rows outside the edges are counted under a NULL bin, so the
    # facets present come from this small aggregate, not a second scan.
    binned = (df.select(*facets, F.when(inside, b).alias("bin"))
              .groupBy(*facets, "bin").agg(F.count(F.lit(1)).alias("count")))
    counts = binned.where(F.col("bin").isNotNull()).select(
        *[F.col(c).alias(f"_c_{c}") for c in [*facets, "bin"]], F.col("count").alias("_c_count"))
    grid = (binned.select(*facets).distinct() if facets else df.sparkSession.range(1).select())
    grid = grid.select(*facets, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    cond = reduce(lambda a, b2: a & b2, [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in [*facets, "bin"]])
    out = grid.join(counts, cond, "left").select(
        *facets, F.col("bin").cast("int").alias("bin"),
        (F.lit(lo) + F.col("bin").cast("double") * F.lit(step)).alias("lo"),
        (F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(step)).alias("hi"),
        F.coalesce(F.col("_c_count"), F.lit(0)).cast("long").alias("count"))
    return out


def pearson_columns(x: Column, y: Column, prefix: str) -> list[Column]:
    """Aggregates over complete (x, y) pairs: n, population covariance and the
    Pearson correlation, which is NULL when either side is constant or n < 2."""
    both = x.isNotNull() & y.isNotNull()
    xm, ym = F.when(both, x), F.when(both, y)
    n = F.count(xm)
    cov = F.covar_pop(xm, ym)
    sx, sy = F.stddev_pop(xm), F.stddev_pop(ym)
    corr = F.when((n >= 2) & (sx > 0) & (sy > 0), cov / (sx * sy))
    return [n.alias(f"{prefix}_n"), cov.alias(f"{prefix}_cov"), corr.alias(f"{prefix}_corr")]


def pairwise_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]],
                          left_name: str, right_name: str) -> DataFrame:
    """Pearson correlation of many column pairs in one pass over ``df``.

    Each row is exploded into one (pair, x, y) row per pair with both values
    present, and a single grouped aggregate keyed by the pair computes n,
    covariance and deviations. The generated code stays the same size however
    many pairs there are, and the partial aggregate leaves one row per pair
    per task to shuffle.
    """
    cells = ", ".join(f"named_struct('p', {i}, 'x', CAST(`{a}` AS DOUBLE), 'y', CAST(`{b}` AS DOUBLE))"
                      for i, (a, b) in enumerate(pairs))
    long = (df.selectExpr(f"inline(array({cells}))")
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    stats = long.groupBy("p").agg(*pearson_columns(F.col("x"), F.col("y"), "s"))
    names = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], f"p int, {left_name} string, {right_name} string")
    out = names.join(stats, "p", "left")
    return out.select(left_name, right_name, F.coalesce(F.col("s_n"), F.lit(0)).cast("long").alias("n"),
                      F.col("s_corr").alias("correlation"))


def number_within(df: DataFrame, entity: str | Sequence[str], order: str | Sequence[Column],
                  bucket: Column, name: str = "seq") -> DataFrame:
    """Number each entity's rows 1, 2, ... in ``order`` without one task per entity.

    Rows are cut into (entity, bucket) pieces, such as years or days, where
    the bucket must rise with ``order``; a small table of piece sizes gives
    each piece its starting offset, and row_number runs within the pieces. A
    very large entity is spread over its buckets.
    """
    keys = [entity] if isinstance(entity, str) else list(entity)
    ordering = [F.col(order)] if isinstance(order, str) else list(order)
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    w = (Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*ordering)
    cond = [b[k].eqNullSafe(offsets[k]) for k in [*keys, "_bucket"]]
    joined = b.join(offsets, cond).select(b["*"], offsets["_offset"])
    return (joined.withColumn(name, (F.row_number().over(inner) + F.col("_offset")).cast("int"))
            .drop("_bucket", "_offset"))


def recovery(df: DataFrame, entity: Sequence[str], period: str, value: str, event: Any) -> DataFrame:
    """How each entity's series went on after an event, such as a recession.

    ``base`` is the value in the period ``event``, ``peak`` the largest later
    value, ``peak_at`` the first period that has it, and ``recovered_at`` the
    first period after that with a value of at most ``base``, null if there is
    none. Missing periods are passed over. Entities without a base or a later
    value are left out. Expects at most one value per entity and period, so an
    entity's series, which is sorted within its row, is as long as the calendar.
    """
    at, v = F.col(period), F.col(value)
    later = df.where((at >= event) & v.isNotNull()).groupBy(*entity).agg(
        F.max(F.when(at == event, v)).alias("base"), F.max(F.when(at > event, v)).alias("peak"),
        F.array_sort(F.collect_list(F.when(at > event, F.struct(at.alias("at"), v.alias("v"))))).alias("_series"))

    def first(series: Column, holds: Callable[[Column], Column]) -> Column:
        return F.get(F.filter(series, holds), 0)["at"]

    peaked = later.where(F.col("base").isNotNull() & F.col("peak").isNotNull()).withColumn(
        "peak_at", first(F.col("_series"), lambda x: x["v"] == F.col("peak")))
    back = first(F.col("_series"), lambda x: (x["at"] > F.col("peak_at")) & (x["v"] <= F.col("base")))
    return peaked.select(*entity, "base", "peak", "peak_at", back.alias("recovered_at"))


def contains_join(left: DataFrame, right: DataFrame, text: str, pattern: str,
                  block_on: Sequence[str] = (), gram: int = 4) -> DataFrame:
    """Pairs where ``left[text]`` contains ``right[pattern]`` (case-sensitive).

    A substring test has no equi-key, so it is blocked exactly: a pattern of
    at least ``gram`` characters can only occur where the text holds its first
    ``gram`` characters, so each text is exploded into its distinct grams and
    the join is an equi-join on (block keys, gram), followed by the exact
    test. A shorter pattern is itself a gram of its length; an empty one is in
    every text. Column names of the two sides must not clash apart from
    ``block_on``.
    """
    def grams(size: int) -> F.Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1))),
                           lambda i: F.substring(F.col(text), i, size))

    every = F.array_distinct(F.concat(F.array(F.lit("")), *[grams(n) for n in range(1, gram + 1)]))
    texts = left.withColumn("_gram", F.explode(every))
    patterns = right.withColumn("_gram", F.substring(pattern, 1, gram))
    return (texts.join(patterns, [*block_on, "_gram"])
            .where(F.col(text).contains(F.col(pattern))).drop("_gram"))


def unpivot_periods(df: DataFrame, ids: Sequence[str], period_cols: Sequence[str],
                    period_name: str, value_name: str, period_type: str = "int") -> DataFrame:
    """Turn one column per period into (period, value) rows; NULL cells are dropped."""
    long = df.unpivot(list(ids), list(period_cols), "_period", value_name)
    return long.where(F.col(value_name).isNotNull()).select(
        *ids, F.col("_period").cast(period_type).alias(period_name), value_name)


def question_rows(parts: Sequence[tuple[str, DataFrame]], answer: str = "answer") -> DataFrame:
    """Stack one-value DataFrames into (question, answer) rows.

    Each part is a DataFrame whose single column holds the answer in a
    single row (empty inputs give NULL). All parts are one union, so Spark
    plans the whole report as one job.
    """
    rows = [df.toDF("_v", *df.columns[1:]).agg(F.first("_v").cast("double").alias(answer))
            .select(F.lit(q).alias("question"), answer) for q, df in parts]
    return reduce(DataFrame.unionByName, rows)


def section_rows(parts: Sequence[DataFrame]) -> DataFrame:
    """Union (section, item, value) parts into one report table."""
    return reduce(DataFrame.unionByName, [p.select(
        F.col("section").cast("string"), F.col("item").cast("string"),
        F.col("value").cast("double")) for p in parts])
