"""Operators against brute-force Python on small invented rows."""

import itertools
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.core import (
    competition_rank,
    contains_join,
    histogram,
    latest_per_key,
    number_within,
    pairwise_correlations,
    present_in_all,
    rows_at_max,
    top_ranked,
    unpivot_periods,
)
from tessera.operators.models import (
    class_report,
    cluster_agreement,
    kmeans_fixed_point,
    multiclass_classifiers,
    rank_sum_auc,
)


def test_latest_per_key_keeps_greatest_row_per_key(spark):
    rows = [("a", 1, 5.0, "x"), ("a", 2, 1.0, "y"), ("a", 2, 3.0, "z"), ("b", 1, None, "w"),
            ("b", 1, 2.0, None), ("c", None, 1.0, "v")]
    df = spark.createDataFrame(rows, "k string, t int, v double, p string")
    got = {r["k"]: (r["t"], r["v"], r["p"]) for r in latest_per_key(df, ["k"], ["t", "v"], ["p"]).collect()}
    assert got == {"a": (2, 3.0, "z"), "b": (1, 2.0, None), "c": (None, 1.0, "v")}


def test_latest_per_key_smallest(spark):
    df = spark.createDataFrame([(1, "f2", "x"), (1, "f1", "y"), (2, "f3", "z")], "k int, f string, p string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["f"], ["p"], smallest=True).collect())
    assert got == [(1, "f1", "y"), (2, "f3", "z")]


def test_rows_at_max_keeps_ties(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 3.0), ("c", 1.0), ("d", None)], "id string, v double")
    assert sorted(r["id"] for r in rows_at_max(df, "v").collect()) == ["a", "b"]


def test_competition_rank_matches_rank_window(spark):
    random.seed(3)
    rows = [(i, float(random.randint(0, 6))) for i in range(60)]
    df = spark.createDataFrame(rows, "id int, v double")
    got = {r["id"]: r["rank"] for r in competition_rank(df, "v").collect()}
    want = {r["id"]: r["r"] for r in df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc()))).collect()}
    assert got == want


def test_top_ranked_keeps_ties_at_the_cut(spark):
    rows = [(1, 9), (2, 8), (3, 8), (4, 7), (5, 7), (6, 7), (7, 1)]
    df = spark.createDataFrame(rows, "u int, n long")
    got = sorted((r["u"], r["rank"]) for r in top_ranked(df, "n", 4).collect())
    assert got == [(1, 1), (2, 2), (3, 2), (4, 4), (5, 4), (6, 4)]


def test_present_in_all(spark):
    rows = [("s1", 1), ("s1", 2), ("s1", 3), ("s2", 1), ("s2", 3), ("s3", 1), ("s3", 2), ("s3", 3), ("s3", 3)]
    df = spark.createDataFrame(rows, "s string, y int")
    assert sorted((r["s"], r["periods"]) for r in present_in_all(df, "s", "y").collect()) == [("s1", 3), ("s3", 3)]


def test_histogram_edges_and_empty_bins(spark):
    values = [0.0, 1.99, 2.0, 39.9, 40.0, 40.1, -0.1, None, 5.9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["bin"]: r["count"] for r in histogram(df, "v", 0.0, 2.0, 20).collect()}
    assert len(got) == 20
    assert got[0] == 2 and got[1] == 1 and got[2] == 1 and got[19] == 2
    assert sum(got.values()) == 6


def test_histogram_facets_generate_full_grid(spark):
    df = spark.createDataFrame([("a", 0.5), ("a", 1.5), ("b", None), (None, 2.0)], "f string, v double")
    rows = histogram(df, "v", 0.0, 1.0, 3, facets=["f"]).collect()
    assert len(rows) == 9
    by = {(r["f"], r["bin"]): r["count"] for r in rows}
    assert by[("a", 0)] == 1 and by[("a", 1)] == 1 and by[(None, 2)] == 1 and by[("b", 0)] == 0


def _pearson(xs, ys):
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    n = len(pairs)
    if n < 2:
        return n, None
    mx = sum(p[0] for p in pairs) / n
    my = sum(p[1] for p in pairs) / n
    sxx = sum((p[0] - mx) ** 2 for p in pairs)
    syy = sum((p[1] - my) ** 2 for p in pairs)
    if sxx == 0 or syy == 0:
        return n, None
    return n, sum((p[0] - mx) * (p[1] - my) for p in pairs) / math.sqrt(sxx * syy)


def test_pairwise_correlations_masks_incomplete_pairs(spark):
    random.seed(5)
    a = [random.random() if i % 7 else None for i in range(50)]
    b = [random.random() * 3 if i % 5 else None for i in range(50)]
    c = [2.0] * 50
    df = spark.createDataFrame(list(zip(a, b, c)), "a double, b double, c double")
    got = {(r["x"], r["y"]): (r["n"], r["correlation"])
           for r in pairwise_correlations(df, [("a", "b"), ("a", "c")], "x", "y").collect()}
    n, r = _pearson(a, b)
    assert got[("a", "b")][0] == n and math.isclose(got[("a", "b")][1], r, rel_tol=1e-9)
    assert got[("a", "c")][1] is None


def test_number_within_matches_row_number(spark):
    random.seed(7)
    rows = [(f"s{i % 3}", 1000 + random.randint(0, 4), i) for i in range(90)]
    df = spark.createDataFrame(rows, "s string, y int, t int")
    got = {(r["s"], r["t"]): r["seq"] for r in number_within(df, "s", "t", F.col("y") * 0 + F.col("t") / 30).collect()}
    want = {(r["s"], r["t"]): r["n"] for r in
            df.withColumn("n", F.row_number().over(Window.partitionBy("s").orderBy("t"))).collect()}
    assert got == want


def test_contains_join_matches_nested_loop(spark):
    texts = [(1, "Alpha County, AA"), (2, "Beta County, AA"), (3, "Alphabet County, BB"), (4, "Al, AA")]
    pats = [(10, "Alpha County", "AA"), (11, "Alpha", "BB"), (12, "Al", "AA"), (13, "Gamma", "AA")]
    left = spark.createDataFrame([(i, t, t[-2:]) for i, t in texts], "tid int, text string, st string")
    right = spark.createDataFrame(pats, "pid int, pat string, st string")
    got = sorted((r["tid"], r["pid"]) for r in contains_join(left, right, "text", "pat", ["st"]).collect())
    want = sorted((i, j) for (i, t), (j, p, s) in itertools.product(texts, pats) if s == t[-2:] and p in t)
    assert got == want


@pytest.mark.parametrize("keys", [[], ["st"]])
def test_contains_join_finds_short_patterns(spark, keys):
    texts, pats = ["the cat sat", "ca", "", "dog"], ["cat", "c", "", "the cat sat", "og", "t s", "x"]
    left = spark.createDataFrame([(t, "A") for t in texts], "text string, st string").select("text", *keys)
    right = spark.createDataFrame([(p, "A") for p in pats], "pat string, st string").select("pat", *keys)
    got = sorted((r["text"], r["pat"]) for r in contains_join(left, right, "text", "pat", keys).collect())
    assert got == sorted((t, p) for t, p in itertools.product(texts, pats) if p in t)


def test_unpivot_drops_null_cells(spark):
    df = spark.createDataFrame([("x", 1.0, None), ("y", None, 2.0)], "a string, `2005` double, `2006` double")
    got = sorted(tuple(r) for r in unpivot_periods(df, ["a"], ["2005", "2006"], "year", "v").collect())
    assert got == [("x", 2005, 1.0), ("y", 2006, 2.0)]


def _auc(scores, labels):
    pos = [s for s, l in zip(scores, labels) if l == 1]
    neg = [s for s, l in zip(scores, labels) if l == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def test_rank_sum_auc_against_pairs(spark):
    random.seed(11)
    rows = [(float(random.randint(0, 5)), int(random.random() < 0.4)) for _ in range(120)] + [(None, 1)]
    df = spark.createDataFrame(rows, "s double, y int")
    got = rank_sum_auc(df, "s", "y").collect()[0]
    clean = [r for r in rows if r[0] is not None]
    assert got["n"] == len(clean)
    assert math.isclose(got["auc"], _auc([r[0] for r in clean], [r[1] for r in clean]), rel_tol=1e-12)


def test_rank_sum_auc_null_for_one_class(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "s double, y int")
    assert rank_sum_auc(df, "s", "y").collect()[0]["auc"] is None


def test_class_report_weighted_row(spark):
    rows = [(1, 1), (1, 2), (2, 2), (2, 2), (3, 1)]
    df = spark.createDataFrame(rows, "y int, p int")
    rep = {r["class"]: r for r in class_report(df, "y", "p", [1, 2, 3]).collect()}
    assert rep[3]["f1"] == 0.0 and rep[0]["support"] == 5
    f1_1 = 2 * 0.5 * 0.5 / 1.0
    f1_2 = 2 * (2 / 3) * 1.0 / (2 / 3 + 1.0)
    assert math.isclose(rep[0]["f1"], (2 * f1_1 + 2 * f1_2) / 5)


def test_kmeans_result_is_a_fixed_point(spark):
    random.seed(13)
    pts = [(i, random.gauss(0, 1), random.gauss(0, 1)) for i in range(40)]
    pts += [(100 + i, random.gauss(8, 1), random.gauss(8, 1)) for i in range(40)]
    df = spark.createDataFrame(pts, "id int, x double, y double")
    assigned, centres = kmeans_fixed_point(df, ["x", "y"], 2)
    rows = assigned.collect()
    for j, c in enumerate(centres):
        members = [r for r in rows if r["cluster"] == j]
        assert members
        assert math.isclose(c[0], sum(r["x"] for r in members) / len(members), rel_tol=1e-9)
    for r in rows:
        d = [(r["x"] - c[0]) ** 2 + (r["y"] - c[1]) ** 2 for c in centres]
        assert d[r["cluster"]] <= min(d)


def test_cluster_agreement_maps_to_majority(spark):
    rows = [(0, 1), (0, 1), (0, 0), (1, 0), (1, 0), (1, 1)]
    df = spark.createDataFrame(rows, "c int, y int")
    got = cluster_agreement(df, "c", "y").collect()[0]
    assert got["rows"] == 6
    assert math.isclose(got["raw_agreement"], 2 / 6) and math.isclose(got["mapped_agreement"], 4 / 6)


def test_kmeans_on_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "id int, x double, y double")
    assigned, centres = kmeans_fixed_point(df, ["x", "y"], 2)
    assert assigned.count() == 0 and centres == []


def test_each_multiclass_model_recovers_separable_classes(spark):
    """Made-up rows in which class k has a high feature k."""
    from pyspark.ml.linalg import Vectors
    rows = [(float(k), Vectors.dense([5.0 + i % 3 if j == k else float(i % 2) for j in range(3)]))
            for k in range(3) for i in range(30)]
    data = spark.createDataFrame(rows, ["label", "features"]).persist()
    for name, model in multiclass_classifiers(3, 3).items():
        wrong = model.fit(data).transform(data).where("label <> prediction").count()
        assert wrong == 0, name
    data.unpersist()
