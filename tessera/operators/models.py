"""Model fitting and evaluation on Spark MLlib, plus exact metrics as aggregates.

Only quantities bounded by the schema or the model come back to the driver:
coefficients, cluster centres and per-class counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool
from typing import Any

from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark import StorageLevel, inheritable_thread_target


ROWS_PER_TASK = 10_000  # the least that a task should hold when models are fitted


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def fit_ols(df: DataFrame, features: Sequence[str], label: str) -> dict:
    """Ordinary least squares with an intercept on rows complete in all columns.

    Returns the coefficients by feature, the intercept, in-sample R squared,
    root mean squared error, the row count and the fitted model.
    """
    rows = df.select(*features, label).na.drop()
    data = assemble(rows, features).select("features", F.col(label).cast("double").alias("label"))
    model = LinearRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                             standardization=False).fit(data)
    summary = model.summary
    return {
        "coefficients": dict(zip(features, [float(c) for c in model.coefficients])),
        "intercept": float(model.intercept),
        "r2": float(summary.r2),
        "rmse": float(summary.rootMeanSquaredError),
        "n": int(summary.numInstances),
        "model": model,
        "data": data,
    }


def _nearest(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the lower index."""
    dists = [sum(((F.col(c) - F.lit(float(m[i]))) ** 2 for i, c in enumerate(cols)), F.lit(0.0))
             for m in centres]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        best = F.when(dists[j] < best_d, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, dists[j])
    return best


def kmeans_fixed_point(df: DataFrame, cols: Sequence[str], k: int, seed: int = 7,
                       max_polish: int = 1000) -> tuple[DataFrame, list[list[float]]]:
    """k-means whose result is a fixed point of Lloyd's step.

    MLlib's k-means|| start and iterations give the centres; then Lloyd steps
    run as DataFrame aggregates (assign to the nearest centre, average per
    cluster) until no row changes its cluster, so every member is nearest its
    own centre and every centre is its members' mean. Raises an error when
    ``max_polish`` steps do not lead there. Returns the rows with a
    ``cluster`` column and the centres.
    """
    points = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if points.limit(1).count() == 0:
            return points.withColumn("cluster", F.lit(None).cast("int")), []
        data = assemble(points, cols, "_features")
        model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="_features").fit(data)
        centres = [[float(x) for x in c] for c in model.clusterCenters()]
        for _ in range(max_polish):
            assigned = points.withColumn("cluster", _nearest(cols, centres))
            means = (assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols])
                     .collect())
            new = [list(c) for c in centres]
            for row in means:
                new[row["cluster"]] = [float(row[c]) for c in cols]
            before, centres = centres, new
            if new == before or not assigned.where(F.col("cluster") != _nearest(cols, new)).limit(1).count():
                break
        else:
            raise RuntimeError(f"k-means has not converged after {max_polish} steps")
        result = points.withColumn("cluster", _nearest(cols, centres))
        return result, centres
    finally:
        points.unpersist()


def cluster_agreement(df: DataFrame, cluster: str, label: str) -> DataFrame:
    """Share of rows whose cluster id equals the label, and the share after
    mapping each cluster to its most frequent label (ties: smaller label).

    Works on the contingency counts, which are bounded by clusters x labels.
    """
    counts = df.groupBy(cluster, label).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(cluster).orderBy(F.col("_n").desc(), F.col(label).asc())
    mapped = counts.withColumn("_pick", F.row_number().over(w) == 1)
    return mapped.agg(
        F.sum("_n").alias("rows"),
        (F.sum(F.when(F.col(cluster) == F.col(label), F.col("_n")).otherwise(0)) / F.sum("_n")).alias("raw_agreement"),
        (F.sum(F.when(F.col("_pick"), F.col("_n")).otherwise(0)) / F.sum("_n")).alias("mapped_agreement"))


def rank_sum_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve in the rank-sum form, ties counting one half.

    AUC = sum over score values v of pos(v) * (neg(< v) + neg(v) / 2) / (P N).
    Rows are first counted per (group, score value); the running count of
    negatives runs over those distinct values only. NULL when a class is empty.
    """
    data = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    counts = data.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("_neg"))
    w = (Window.partitionBy(*by) if by else Window).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = counts.withColumn("_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    return below.groupBy(*by).agg(
        (F.sum("_pos") + F.sum("_neg")).cast("long").alias("n"),
        F.sum("_pos").cast("long").alias("positives"),
        F.try_divide(F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)),
                     F.sum("_pos").cast("double") * F.sum("_neg").cast("double")).alias("auc"))


def class_report(pred: DataFrame, label: str, prediction: str, classes: Sequence[int]) -> DataFrame:
    """Per-class support, precision, recall and F1 (0 when undefined), plus a
    row class = 0 with the support-weighted averages. Computed from the
    confusion counts, which are bounded by the number of classes squared."""
    conf = pred.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("_n"))
    per = []
    for c in classes:
        per.append(conf.agg(
            F.lit(int(c)).alias("class"),
            F.sum(F.when(F.col(label) == c, F.col("_n")).otherwise(0)).cast("long").alias("support"),
            F.sum(F.when((F.col(label) == c) & (F.col(prediction) == c), F.col("_n")).otherwise(0)).alias("_tp"),
            F.sum(F.when(F.col(prediction) == c, F.col("_n")).otherwise(0)).alias("_pp")))
    table = reduce(DataFrame.unionByName, per)
    precision = F.coalesce(F.try_divide(F.col("_tp"), F.col("_pp")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("_tp"), F.col("support")), F.lit(0.0))
    table = table.select("class", "support", precision.alias("precision"), recall.alias("recall"))
    table = table.withColumn("f1", F.coalesce(F.try_divide(
        2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)))
    weighted = table.agg(
        F.lit(0).alias("class"), F.sum("support").cast("long").alias("support"),
        *[F.coalesce(F.try_divide(F.sum(F.col(m) * F.col("support")), F.sum("support")), F.lit(0.0)).alias(m)
          for m in ("precision", "recall", "f1")])
    return table.unionByName(weighted).select(
        F.col("class").cast("int"), "support", "precision", "recall", "f1")


def impute_means(train: DataFrame, test: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Replace NULLs by the training mean of each column, in both parts."""
    outs = [f"_{c}_filled" for c in cols]
    model = Imputer(inputCols=list(cols), outputCols=outs, strategy="mean").fit(train)

    def apply(df):
        filled = model.transform(df)
        for c, o in zip(cols, outs):
            filled = filled.withColumn(c, F.col(o)).drop(o)
        return filled
    return apply(train), apply(test)


def binary_classifiers(n_features: int, seed: int = 7) -> dict:
    """The six model families compared on a two-class task."""
    return {
        "logistic_regression": LogisticRegression(maxIter=50),
        "random_forest": RandomForestClassifier(numTrees=20, maxDepth=5, seed=seed),
        "boosted_trees": GBTClassifier(maxIter=20, maxDepth=5, seed=seed),
        "linear_svc": LinearSVC(maxIter=50),
        "naive_bayes": NaiveBayes(smoothing=1.0, modelType="multinomial"),
        "perceptron": MultilayerPerceptronClassifier(
            layers=[n_features, max(2, n_features // 2), 2], maxIter=100, seed=seed),
    }


def multiclass_classifiers(n_features: int, classes: int, seed: int = 7) -> dict:
    """The same families for labels 0 to ``classes`` - 1. Boosted trees and the
    linear SVM tell only two classes apart, so they are fitted once per class,
    against the rest."""
    models = binary_classifiers(n_features, seed)
    for name in ("boosted_trees", "linear_svc"):
        models[name] = OneVsRest(classifier=models[name], parallelism=classes)
    models["perceptron"].setLayers([n_features, max(classes, n_features // 2), classes])
    return models


def in_full_tasks(rows: DataFrame) -> DataFrame:
    """``rows``, persisted or written before, in fewer partitions if they are
    small. Fitting passes over them hundreds of times, and a task costs more
    than the few rows in it."""
    return rows.coalesce(max(1, -(-rows.count() // ROWS_PER_TASK)))


def side_by_side(spark: SparkSession, jobs: Sequence[Callable[[], Any]]) -> list:
    """The results of jobs that run at the same time, in their order.

    A model is fitted by hundreds of short Spark jobs, one after another, which
    leave most cores idle; those of several models fill them.
    """
    with ThreadPool(max(1, len(jobs))) as pool:
        waiting = [pool.apply_async(inheritable_thread_target(spark)(job)) for job in jobs]
        return [w.get() for w in waiting]


def binary_scores(pred: DataFrame, label: str = "label") -> tuple[float | None, float]:
    """Exact area under the ROC curve of the raw score (no binning, ties
    counting one half) and the support-weighted F1 of a fitted model's
    predictions, each one distributed pass."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol=label,
                                        metricName="areaUnderROC", numBins=0).evaluate(pred)
    f1 = MulticlassClassificationEvaluator(labelCol=label, predictionCol="prediction",
                                           metricName="f1").evaluate(pred)
    return (None if auc != auc else float(auc)), float(f1)
