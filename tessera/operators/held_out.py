"""Predictions of each group from all other groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# From hardly any shrinking of the weights to predicting the mean.
PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)


def predict_from_other_groups(df: DataFrame, group: str, features: list[str], label: str, name: str) -> DataFrame:
    """``df`` with a column ``name``: the label predicted by a ridge regression
    that saw no row of the same group. Null where there is no other group.

    How strongly weights are shrunk is chosen by predicting each of the other
    groups from the rest of them. A missing feature counts as zero, beside a term that says whether it is
    there, so no row is lost. One pass sums up, per group, the products of all
    pairs of terms; from these the driver solves one small system per group. It
    holds as many numbers per group as there are pairs of terms. Sums of other
    groups never include the group itself, so its labels can't reach its
    predictions even by rounding.
    """
    terms = [F.lit(1.0)]
    for feature in features:
        value = F.col(f"`{feature}`").cast("double")
        terms += [F.coalesce(value, F.lit(0.0)), value.isNotNull().cast("double")]
    rows = df.withColumn("_terms", F.array(*terms))
    size = len(terms) + 1
    both = F.array_append("_terms", F.col(label))
    products = F.flatten(F.transform(both, lambda a: F.transform(both, lambda b: a * b)))
    sums = rows.where(F.col(label).isNotNull()).select(group, F.posexplode(products).alias("_at", "_product")).groupBy(
        group, "_at").agg(F.sum("_product").alias("_sum"))
    moments: dict[str | None, np.ndarray] = {}
    for row in sums.collect():
        moments.setdefault(row[group], np.zeros(size * size))[row["_at"]] = row["_sum"]

    fits = []
    for (one,) in df.select(group).distinct().collect():
        others = [moments[g].reshape(size, size) for g in sorted(moments, key=str) if g != one]
        if others:
            fits.append((one, _best_fit(others)))
    weights = df.sparkSession.createDataFrame(fits, f"_group {dict(df.dtypes)[group]}, _weights array<double>")
    joined = rows.join(F.broadcast(weights), F.col(group).eqNullSafe(F.col("_group")), "left")
    return joined.withColumn(name, _dot("_terms", "_weights")).select(*df.columns, name)


def _best_fit(groups: list[np.ndarray]) -> list[float]:
    """Weights of the terms for all groups, with the penalty that predicts each
    group best from the others."""
    total = np.sum(groups, axis=0)
    penalty = PENALTIES[-1]
    if len(groups) > 1:
        errors = np.zeros(len(PENALTIES))
        for held in groups:
            fits = np.hstack([_ridge(total - held), -np.ones((len(PENALTIES), 1))])
            errors += np.einsum("pi,ij,pj->p", fits, held, fits)
        penalty = PENALTIES[int(errors.argmin())]
    return [float(w) for w in _ridge(total)[PENALTIES.index(penalty)]]


def _ridge(moments: np.ndarray) -> np.ndarray:
    """Weights of the terms for each penalty, from the summed products of terms
    and label. The first term is the constant, which is not shrunk; terms that
    never vary get no weight."""
    n = moments[0, 0]
    means = moments[0, 1:] / n
    spread = moments[1:, 1:] / n - np.outer(means, means)
    varies = np.diag(spread)[:-1] > 1e-9 * np.diag(moments)[1:-1] / n
    scale = np.where(varies, np.sqrt(np.abs(np.diag(spread)[:-1])), np.inf)
    values, axes = np.linalg.eigh(spread[:-1, :-1] / np.outer(scale, scale))
    along = axes.T @ (spread[:-1, -1] / scale)
    slopes = np.array([axes @ (along / (np.maximum(values, 0.0) + p)) / scale for p in PENALTIES])
    return np.hstack([(means[-1] - slopes @ means[:-1])[:, None], slopes])


def _dot(left: str, right: str) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
