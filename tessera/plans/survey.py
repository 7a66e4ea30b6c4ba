"""Health survey jobs: cutting fixed-width responses by a layout table, then
screening, describing, correlating and modelling the health targets.

``survey_layout`` lists (start, name, length) of each field, 1-based; the
layout is read at run time, so the same code cuts a file of 40 or 300
fields. Every field is a number or blank. Codes 7/9, 77/99, 777/999 and
7777/9999 (by field length) mean "don't know" or "refused" and become NULL.
In the day-count fields (PHYSHLTH, MENTHLTH, POORHLTH) 88 means no days.
"""

from __future__ import annotations

from functools import partial

from pyspark import StorageLevel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.core import latest_per_key, pairwise_correlations, section_rows
from tessera.operators.models import (
    assemble,
    binary_classifiers,
    binary_scores,
    class_report,
    fit_ols,
    impute_means,
    in_full_tasks,
    multiclass_classifiers,
    rank_sum_auc,
    side_by_side,
)
from tessera.session import load_table, output_path, write_table

ID_FIELD = "SEQNO"
# Non-answer codes ("don't know", "refused") by field length.
NON_ANSWERS = {1: (7.0, 9.0), 2: (77.0, 99.0), 3: (777.0, 999.0), 4: (7777.0, 9999.0)}
DAY_FIELDS = ("PHYSHLTH", "MENTHLTH", "POORHLTH")
NO_DAYS = 88.0
TARGETS = ("GENHLTH", "PHYSHLTH", "MENTHLTH", "POORHLTH")
# Candidate predictors of the health targets.
CANDIDATES = ("HLTHPLN1", "PERSDOC2", "MEDCOST", "CHECKUP1", "EXERANY2", "SLEPTIM1", "CVDINFR4",
              "CVDCRHD4", "CVDSTRK3", "ASTHMA3", "CHCCOPD1", "HAVARTH3", "ADDEPEV2", "CHCKIDNY",
              "DIABETE3", "EMPLOY1", "CHILDREN", "INCOME2", "VETERAN3", "_PHYS14D", "_RFHLTH")
PAIR_SET = ("_RFHLTH", "_PHYS14D")
# Fields described over valid answers only, with their valid ranges.
DESCRIBED = (("GENHLTH", 1, 5, False), ("PHYSHLTH", 1, 30, True), ("MENTHLTH", 1, 30, True),
             ("POORHLTH", 1, 30, True), ("SLEPTIM1", 1, 24, False), ("INCOME2", 1, 8, False))
POOR_HEALTH = 4
POOR_DAYS = 14
WEIGHT_FIELD = "_LLCPWT"
# Groups of people and the field that tells them apart.
DIMENSIONS = {"all": None, "state": "_STATE", "sex": "SEX", "age": "_AGEG5YR"}


def layout_fields(layout: DataFrame) -> list[tuple[str, int, int]]:
    """The (name, start, length) fields of a layout table, in start order.

    The layout has one row per field, so it is bounded by the schema and is
    read to the driver to generate the projection.
    """
    rows = layout.select("name", "start", "length").orderBy("start").collect()
    return [(r["name"], int(r["start"]), int(r["length"])) for r in rows]


def parse_responses(lines: DataFrame, fields: list[tuple[str, int, int]]) -> tuple[DataFrame, DataFrame]:
    """Cut survey lines into one double column per field.

    Returns (responses, rejected lines). A field exists only when the line
    reaches its last position; blank is NULL; non-answer codes are NULL. A
    line without a complete numeric SEQNO is rejected; an id on several
    lines keeps the longest line (ties: the greater text).
    """
    by_name = {n: (s, l) for n, s, l in fields}
    s, l = by_name[ID_FIELD]
    line = F.col("line")
    seq = F.trim(F.substring(line, s, l))
    valid = F.coalesce((F.length(line) >= s + l - 1) & seq.rlike("^[0-9]+$"), F.lit(False))
    tagged = lines.select("line", seq.alias("seqno"), valid.alias("_valid"))
    rejected = tagged.where(~F.col("_valid")).select("line")
    chosen = latest_per_key(tagged.where("_valid").withColumn("_len", F.length("line")),
                            ["seqno"], ["_len", "line"])
    parsed = [(n, st, ln) for n, st, ln in fields if n != ID_FIELD]
    # Three narrow projections (text, number, non-answers) instead of one
    # nested expression per field keep the generated code small; each is
    # one SQL projection, so a layout of hundreds of fields costs one call.
    text = chosen.selectExpr("seqno", "length(line) AS _len",
                             *[f"trim(substring(line, {st}, {ln})) AS `{n}`" for n, st, ln in parsed])
    numbers = text.selectExpr("seqno", *[
        f"CASE WHEN _len >= {st + ln - 1} AND `{n}` <> '' THEN try_cast(`{n}` AS DOUBLE) END AS `{n}`"
        for n, st, ln in parsed])

    def clean(name: str, length: int) -> str:
        if length not in NON_ANSWERS:
            return f"`{name}`"
        codes = ", ".join(repr(c) for c in NON_ANSWERS[length])
        return f"CASE WHEN `{name}` NOT IN ({codes}) THEN `{name}` END AS `{name}`"
    cleaned = numbers.selectExpr("seqno", *[clean(n, ln) for n, st, ln in parsed])
    return cleaned, rejected


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per response id with a double column per layout field."""
    fields = layout_fields(load_table(spark, data_dir, "survey_layout"))
    return parse_responses(load_table(spark, data_dir, "survey_lines"), fields)[0]


def with_days(df: DataFrame) -> DataFrame:
    """Day-count fields with 88 (no days) read as 0."""
    return df.withColumns({c: F.when(F.col(c) == NO_DAYS, F.lit(0.0)).otherwise(F.col(c))
                           for c in DAY_FIELDS if c in df.columns})


def ingest_survey(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parsed responses in long form (one row per id and field), written;
    rejected lines are quarantined."""
    out = out or output_path(spark, "survey")
    fields = layout_fields(load_table(spark, data_dir, "survey_layout"))
    wide, rejected = parse_responses(load_table(spark, data_dir, "survey_lines"), fields)
    write_table(rejected, f"{out}/quarantine")
    names = [n for n, _, _ in fields if n != ID_FIELD]
    long = wide.unpivot(["seqno"], names, "field", "value")
    return write_table(long, f"{out}/table")


def describe_fields(wide: DataFrame) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of six fields over valid
    answers, and the number of answers outside the valid range."""
    parts = []
    for name, lo, hi, days in DESCRIBED:
        v = F.col(name)
        ok = v.between(lo, hi) | (v == NO_DAYS) if days else v.between(lo, hi)
        x = F.when(ok, F.when(v == NO_DAYS, F.lit(0.0)).otherwise(v) if days else v)
        parts.append(F.struct(F.lit(name).alias("field"), F.count(x).alias("n"), F.avg(x).alias("mean"),
                              F.stddev_samp(x).alias("sd_sample"), F.min(x).alias("min"),
                              F.max(x).alias("max"), F.count_if(v.isNotNull() & ~ok).alias("invalid")))
    return wide.agg(F.array(*parts).alias("_r")).select(F.explode("_r").alias("_r")).select("_r.*")


def survey_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe six health fields over valid answers only."""
    return describe_fields(responses(spark, data_dir))


def missing_screen(wide: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Per field: responses, missing values and whether the missing share
    reaches ``threshold``. One aggregate pass over the wide table."""
    names = [c for c in wide.columns if c != "seqno"]
    parts = ", ".join(f"named_struct('field', '{n}', 'responses', count(1), 'missing', count_if(`{n}` IS NULL))"
                      for n in names)
    rows = wide.agg(F.expr(f"array({parts})").alias("_r")).selectExpr("inline(_r)")
    share = F.try_divide("missing", "responses")
    return rows.select("field", "responses", "missing", share.alias("missing_share"),
                       (share >= threshold).alias("flagged"))


def survey_missing_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fields where at least a fifth of responses are blank or non-answers."""
    return missing_screen(responses(spark, data_dir))


def target_features(target: str) -> list[str]:
    """Candidate predictors of a target: the list above plus the other targets."""
    return list(CANDIDATES) + [t for t in TARGETS if t != target]


def target_correlations(wide: DataFrame) -> DataFrame:
    """Pearson correlation of every candidate with every target, over complete
    pairs, all in one aggregate pass."""
    pairs = [(t, f) for t in TARGETS for f in target_features(t)]
    return pairwise_correlations(with_days(wide), pairs, "target", "feature")


def health_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each candidate feature with each of the four health targets."""
    return target_correlations(responses(spark, data_dir))


def top_correlates(correlations: DataFrame, k: int = 5) -> DataFrame:
    """Per target, the ``k`` features with the largest absolute correlation
    (ties: feature name); NULL correlations are left out. The input has one
    row per target and feature, so the window is small."""
    from pyspark.sql import Window
    c = correlations.where(F.col("correlation").isNotNull() & (F.col("feature") != F.col("target")))
    w = Window.partitionBy("target").orderBy(F.abs("correlation").desc(), F.col("feature").asc())
    return (c.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("target", "rank", "feature", "correlation"))


def top_health_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each health target, the five features most correlated in absolute value."""
    return top_correlates(health_target_correlations(spark, data_dir))


def _top_names(top: DataFrame, target: str) -> list[str]:
    rows = top.where(F.col("target") == target).orderBy("rank").select("feature").collect()
    return [r[0] for r in rows]


def linear_fit(wide: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Least squares of ``target`` on ``features`` as (term, estimate) rows,
    with in-sample r2, rmse and the number of responses."""
    spark = wide.sparkSession
    fit = fit_ols(with_days(wide), features, target)
    rows = ([("intercept", fit["intercept"])] + [(f, fit["coefficients"][f]) for f in features]
            + [("r2", fit["r2"]), ("rmse", fit["rmse"]), ("n", float(fit["n"]))])
    return spark.createDataFrame(rows, "term string, estimate double")


def health_linear_fit(spark: SparkSession, data_dir: str, target: str = "GENHLTH") -> DataFrame:
    """Least squares of general health on its five top correlates."""
    wide = responses(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        names = _top_names(top_correlates(target_correlations(wide)), target)
        return linear_fit(wide, target, names)
    finally:
        wide.unpersist()


def regression_sweep(wide: DataFrame, top: DataFrame | None = None) -> DataFrame:
    """Least-squares fits over the four targets and three feature sets.

    ``top`` is the table of top correlates when it is already computed."""
    spark = wide.sparkSession
    prepared = with_days(wide).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        top = (top if top is not None else top_correlates(target_correlations(wide))).collect()
        rows = []
        for target in TARGETS:
            top5 = [r["feature"] for r in sorted(top, key=lambda r: r["rank"]) if r["target"] == target]
            sets = {"all": target_features(target), "top5": top5,
                    "pair": [f for f in PAIR_SET if f != target]}
            for name, feats in sets.items():
                fit = fit_ols(prepared, feats, target)
                rows.append((target, name, len(feats), fit["n"], fit["r2"], fit["rmse"]))
        return spark.createDataFrame(
            rows, "target string, feature_set string, features int, n bigint, r2 double, rmse double")
    finally:
        prepared.unpersist()


def health_regression_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat least-squares fits over the four targets and three feature sets."""
    return regression_sweep(responses(spark, data_dir))


def health_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of ready-made scores for poor general health (GENHLTH >= 4)."""
    wide = with_days(responses(spark, data_dir)).where(F.col("GENHLTH").isNotNull())
    scores = ["_PHYS14D", "PHYSHLTH", "INCOME2"]
    long = wide.select((F.col("GENHLTH") >= POOR_HEALTH).cast("int").alias("label"), *scores).unpivot(
        ["label"], scores, "score", "value")
    return rank_sum_auc(long, "value", "label", by=["score"]).select("score", "n", "positives", "auc")


def split_part(seqno: F.Column) -> F.Column:
    """'test' for one fifth of ids, by the first 8 hex digits of MD5 of the
    id text read as an unsigned integer (mod 5 = 0), else 'train'. The split
    depends only on the id, never on partitioning or order."""
    h = F.conv(F.substring(F.md5(seqno), 1, 8), 16, 10).cast("long")
    return F.when(h % 5 == 0, F.lit("test")).otherwise(F.lit("train"))


def survey_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test part of every response."""
    return responses(spark, data_dir).select("seqno", split_part(F.col("seqno")).alias("part"))


def _split_features(wide: DataFrame, label: F.Column, features: list[str]):
    """Training and test rows as vectors with their labels, NULLs replaced by
    training means. The lines are cut once, and both parts read what was
    written of them."""
    data = with_days(wide).withColumn("label", label).where(F.col("label").isNotNull()).select(
        split_part(F.col("seqno")).alias("_part"), "label", *features)
    data = in_full_tasks(write_table(data, output_path(wide.sparkSession, "survey-split")))
    train = data.where(F.col("_part") == "train")
    test = data.where(F.col("_part") == "test")
    train, test = impute_means(train, test, features)
    return (assemble(train, features).select("features", "label"),
            assemble(test, features).select("features", "label"))


def survey_classifier_comparison(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Six classifiers for good (GENHLTH 1-3) against poor (4-5) health, fitted
    on the keyed training part; area under ROC and weighted F1 on the test
    part. Without training answers of both kinds there is nothing to fit, which
    the status says.

    _RFHLTH is left out of the features: it is the good/poor recoding of
    GENHLTH itself, so with it every model scores perfectly.
    """
    features = [f for f in target_features("GENHLTH") if f != "_RFHLTH"]
    label = F.when(F.col("GENHLTH").isNotNull(), (F.col("GENHLTH") >= POOR_HEALTH).cast("double"))
    train, test = _split_features(responses(spark, data_dir), label, features)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        both = train.select("label").distinct().count() == 2
        for name, model in binary_classifiers(len(features), seed).items():
            if both:
                rows.append((name, *binary_scores(model.fit(train).transform(test)), "ok"))
            else:
                rows.append((name, None, None, "failed: one class only"))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(rows, "model string, auc double, weighted_f1 double, status string")


def survey_health_classes(spark: SparkSession, data_dir: str, method: str = "multinomial") -> DataFrame:
    """Five-level general health predicted on the keyed training part;
    per-class and weighted F1 on the test part.

    ``method`` is "multinomial" (one softmax logistic regression) or
    "one_vs_rest" (one binary logistic regression per class, the class with
    the highest margin wins)."""
    from pyspark.ml.classification import LogisticRegression, OneVsRest
    features = target_features("GENHLTH")
    train, test = _split_features(responses(spark, data_dir), F.col("GENHLTH"), features)
    if method == "one_vs_rest":
        estimator = OneVsRest(classifier=LogisticRegression(maxIter=100, regParam=0.0))
    else:
        estimator = LogisticRegression(family="multinomial", maxIter=100, regParam=0.0)
    model = estimator.fit(train)
    pred = model.transform(test).select(F.col("label").cast("int").alias("label"),
                                        F.col("prediction").cast("int").alias("prediction"))
    return class_report(pred, "label", "prediction", [1, 2, 3, 4, 5])


def survey_class_comparison(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Six classifiers for the five levels of general health, fitted on the
    keyed training part; accuracy and weighted F1 on the test part. With fewer
    than two levels among the training answers there is nothing to fit, which
    the status says."""
    features = [f for f in target_features("GENHLTH") if f != "_RFHLTH"]
    train, test = (part.persist(StorageLevel.MEMORY_AND_DISK) for part in _split_features(
        responses(spark, data_dir), F.col("GENHLTH") - 1, features))
    models = multiclass_classifiers(len(features), 5, seed)

    def scores(name: str) -> list[float]:
        pred = models[name].fit(train).transform(test)
        return [MulticlassClassificationEvaluator(metricName=m).evaluate(pred) for m in ("accuracy", "f1")]

    try:
        if train.select("label").distinct().count() > 1:
            # Boosted trees fill the cores by themselves, and hold the rows once
            # per class, for which there may be no memory beside the others.
            others = [name for name in models if name != "boosted_trees"]
            found = dict(zip(others, side_by_side(spark, [partial(scores, name) for name in others])))
            found["boosted_trees"] = scores("boosted_trees")
            rows = [(name, *found[name], "ok") for name in models]
        else:
            rows = [(name, None, None, "failed: fewer than two classes") for name in models]
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(rows, "model string, accuracy double, weighted_f1 double, status string")


def health_prevalence_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Weighted share of people in poor health with its standard error, for all
    and by state, sex and age group. Written, and read back.

    Only the fields that count are cut from the lines. Each response adds one
    row per dimension and target, which are summed up before they are shuffled.
    """
    wanted = {ID_FIELD, WEIGHT_FIELD, *TARGETS, *(f for f in DIMENSIONS.values() if f)}
    fields = [f for f in layout_fields(load_table(spark, data_dir, "survey_layout")) if f[0] in wanted]
    people = parse_responses(load_table(spark, data_dir, "survey_lines"), fields)[0].where(F.col(WEIGHT_FIELD) > 0)
    no_days = (F.col("PHYSHLTH") == NO_DAYS) & (F.col("MENTHLTH") == NO_DAYS)
    people = people.withColumn("POORHLTH", F.when(F.col("POORHLTH").isNull() & no_days, NO_DAYS).otherwise(F.col("POORHLTH")))

    def poor(target: str) -> Column:
        v = F.col(target)
        if target == "GENHLTH":
            return F.when(v.between(1, 5), (v >= POOR_HEALTH).cast("double"))
        return F.when(v == NO_DAYS, 0.0).when(v.between(1, 30), (v >= POOR_DAYS).cast("double"))

    answers = F.array(*[F.struct(F.lit(t).alias("target"), poor(t).alias("poor")) for t in TARGETS])
    groups = F.array(*[F.struct(F.lit(name).alias("dimension"), (F.col(f).cast("int") if f else F.lit(0)).alias("group_code"))
                       for name, f in DIMENSIONS.items()])
    cells = people.select(F.col(WEIGHT_FIELD).alias("w"), answers.alias("answers"), groups.alias("groups")).select(
        "w", "answers", F.inline("groups")).select("w", "dimension", "group_code", F.inline("answers")).where(
        F.col("group_code").isNotNull() & F.col("poor").isNotNull())
    w, x = F.col("w"), F.col("poor")
    sums = cells.groupBy("dimension", "group_code", "target").agg(
        F.count(F.lit(1)).alias("respondents"), F.sum(w).alias("weight"), (F.sum(w * x) / F.sum(w)).alias("share"),
        F.sum(w * w * x).alias("poor_squares"), F.sum(w * w * (1 - x)).alias("other_squares"))
    share = F.col("share")
    # Each person in poor health is (1 - share) off, each other one share.
    spread = F.col("poor_squares") * (1 - share) * (1 - share) + F.col("other_squares") * share * share
    report = sums.select("dimension", "group_code", "target", "respondents", "share",
                         (F.sqrt(spread) / F.col("weight")).alias("standard_error"))
    return write_table(report, out or output_path(spark, "health-prevalence"))


def health_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The survey questions in one (section, item, value) table.

    The field list comes from the layout at run time; rejected lines are
    quarantined; the parsed responses are written once and every section
    (screen, describe, top correlates, fit quality) is computed from them.
    """
    out = out or output_path(spark, "health_report")
    fields = layout_fields(load_table(spark, data_dir, "survey_layout"))
    wide, rejected = parse_responses(load_table(spark, data_dir, "survey_lines"), fields)
    write_table(rejected, f"{out}/quarantine")
    wide = write_table(wide, f"{out}/responses")
    screen = missing_screen(wide).where("flagged").select(
        F.lit("screen").alias("section"), F.col("field").alias("item"), F.col("missing_share").alias("value"))
    described = describe_fields(wide).select(
        F.lit("describe").alias("section"), F.concat(F.col("field"), F.lit("_mean")).alias("item"),
        F.col("mean").alias("value"))
    ranked = write_table(top_correlates(target_correlations(wide)), f"{out}/top_correlates")
    top = ranked.select(
        F.lit("top").alias("section"), F.concat_ws("_", "target", F.col("rank").cast("string")).alias("item"),
        F.col("correlation").alias("value"))
    fits = regression_sweep(wide, ranked).select(
        F.lit("fit").alias("section"), F.concat_ws("_", "target", "feature_set", F.lit("r2")).alias("item"),
        F.col("r2").alias("value"))
    return write_table(section_rows([screen, described, top, fits]), f"{out}/report")
