"""Jobs without a SQL statement, checked against brute-force computations
(numpy least squares, exact ranks and counts, all-pairs AUC) on sf0.01."""

import math

import numpy as np
import pandas as pd
import pytest

from tessera.plans import survey, tweets, weather


@pytest.fixture(scope="module")
def wide(spark, sf001):
    return survey.with_days(survey.responses(spark, sf001)).toPandas()


def _ols(df, features, target):
    rows = df[features + [target]].dropna()
    x = np.column_stack([np.ones(len(rows)), rows[features].to_numpy(float)])
    y = rows[target].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum()
    return beta, r2, math.sqrt((resid ** 2).mean()), len(rows)


def test_health_linear_fit_matches_numpy(spark, sf001, wide):
    got = {r["term"]: r["estimate"] for r in survey.health_linear_fit(spark, sf001).collect()}
    features = [t for t in got if t not in ("intercept", "r2", "rmse", "n")]
    assert len(features) == 5
    beta, r2, rmse, n = _ols(wide, features, "GENHLTH")
    assert got["n"] == n
    assert math.isclose(got["intercept"], beta[0], rel_tol=1e-6, abs_tol=1e-8)
    for f, b in zip(features, beta[1:]):
        assert math.isclose(got[f], b, rel_tol=1e-6, abs_tol=1e-8)
    assert math.isclose(got["r2"], r2, rel_tol=1e-6) and math.isclose(got["rmse"], rmse, rel_tol=1e-6)


def test_health_correlations_match_pandas(spark, sf001, wide):
    got = {(r["target"], r["feature"]): (r["n"], r["correlation"])
           for r in survey.health_target_correlations(spark, sf001).collect()}
    for (t, f), (n, c) in got.items():
        pair = wide[[t, f]].dropna()
        assert n == len(pair)
        if c is None:
            assert len(pair) < 2 or pair[t].nunique() < 2 or pair[f].nunique() < 2
        else:
            assert math.isclose(c, pair[t].corr(pair[f]), rel_tol=1e-7, abs_tol=1e-9)


def test_survey_describe_matches_pandas(spark, sf001, wide):
    raw = survey.responses(spark, sf001).toPandas()
    got = {r["field"]: r for r in survey.survey_describe(spark, sf001).collect()}
    for name, lo, hi, days in survey.DESCRIBED:
        v = raw[name]
        ok = v.between(lo, hi) | ((v == 88) if days else False)
        x = v[ok].where(~((v[ok] == 88) & days), 0.0) if days else v[ok]
        assert got[name]["n"] == len(x)
        assert math.isclose(got[name]["mean"], x.mean(), rel_tol=1e-9)
        assert math.isclose(got[name]["sd_sample"], x.std(ddof=1), rel_tol=1e-9)
        assert got[name]["invalid"] == int((v.notna() & ~ok).sum())


def test_health_score_auc_against_all_pairs(spark, sf001, wide):
    got = {r["score"]: r for r in survey.health_score_auc(spark, sf001).collect()}
    for score in ("_PHYS14D", "PHYSHLTH", "INCOME2"):
        d = wide[["GENHLTH", score]].dropna()
        label = d["GENHLTH"] >= 4
        pos, neg = d[score][label].to_numpy(), d[score][~label].to_numpy()
        total = sum(((p > neg).sum() + 0.5 * (p == neg).sum()) for p in pos)
        assert got[score]["n"] == len(d) and got[score]["positives"] == len(pos)
        assert math.isclose(got[score]["auc"], total / (len(pos) * len(neg)), rel_tol=1e-12)


def test_category_regression_matches_numpy(spark, sf001):
    enc = tweets.encoded_features(tweets.posts(spark, sf001)).toPandas()
    got = {r["term"]: r["estimate"] for r in tweets.tweet_category_regression(spark, sf001).collect()}
    beta, _, _, n = _ols(enc, ["region", "account_type"], "account_category")
    assert got["n"] == n
    for term, b in zip(("intercept", "region", "account_type"), beta):
        assert math.isclose(got[term], b, rel_tol=1e-6, abs_tol=1e-8)
    pred = beta[0] + beta[1] * enc["region"] + beta[2] * enc["account_type"]
    assert math.isclose(got["pred_mean"], pred.mean(), rel_tol=1e-6)
    assert math.isclose(got["pred_sd"], pred.std(ddof=1), rel_tol=1e-6)


def test_approx_quantiles_within_rank_error(spark, sf001):
    t = weather.readings(spark, sf001, ["TMAX"]).select("station_id", "value").toPandas()
    for r in weather.approx_high_quantiles(spark, sf001).collect():
        values = np.sort(t[t.station_id == r["station_id"]]["value"].to_numpy())
        n = len(values)
        assert r["n"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            lo = np.searchsorted(values, q, side="left") + 1
            hi = np.searchsorted(values, q, side="right")
            slack = max(0.01 * n, 1)
            assert lo - slack <= p * n <= hi + slack


def test_approx_monthly_authors_within_five_percent(spark, sf001):
    p = tweets.posts(spark, sf001).where("publish_time IS NOT NULL").select(
        "year", "month", "external_author_id").toPandas()
    exact = p.groupby(["year", "month"])["external_author_id"].nunique()
    for r in tweets.approx_monthly_authors(spark, sf001).collect():
        assert abs(r["authors"] - exact[(r["year"], r["month"])]) <= 0.05 * exact[(r["year"], r["month"])]


def test_station_clusters_are_a_fixed_point(spark, sf001):
    rows = pd.DataFrame([r.asDict() for r in weather.station_location_clusters(spark, sf001).collect()])
    st = weather.station_table(spark, sf001).toPandas().set_index("station_id")
    rows = rows.join(st[["latitude", "longitude"]], on="station_id")
    centres = rows.groupby("cluster")[["latitude", "longitude"]].mean()
    assert set(rows["cluster"]) == {0, 1}
    for _, r in rows.iterrows():
        c = centres.loc[r["cluster"]]
        assert math.isclose(r["centre_latitude"], c["latitude"], rel_tol=1e-6)
        d = ((centres["latitude"] - r["latitude"]) ** 2 + (centres["longitude"] - r["longitude"]) ** 2)
        assert d.loc[r["cluster"]] <= d.min() + 1e-9


def test_forest_beats_majority_class(spark, sf001):
    got = {r["metric"]: r["value"] for r in tweets.tweet_category_forest(spark, sf001).collect()}
    assert 0 <= got["baseline_accuracy"] <= got["accuracy"] <= 1 and 0 <= got["weighted_f1"] <= 1
    assert got["test_rows"] > 0


def test_health_classes_beat_majority_class(spark, sf001):
    rows = {r["class"]: r for r in survey.survey_health_classes(spark, sf001).collect()}
    test_total = rows[0]["support"]
    assert sum(rows[c]["support"] for c in range(1, 6)) == test_total
    share = max(rows[c]["support"] for c in range(1, 6)) / test_total
    assert rows[0]["f1"] > share * (2 * share / (1 + share))


def test_one_vs_rest_classes_beat_majority_class(spark, sf001):
    rows = {r["class"]: r for r in survey.survey_health_classes(spark, sf001, "one_vs_rest").collect()}
    share = max(rows[c]["support"] for c in range(1, 6)) / rows[0]["support"]
    assert rows[0]["f1"] > share * (2 * share / (1 + share))


def test_sql_over_tables_matches_dataframe_form(spark, sf001):
    from tessera.sources import sql_over_tables
    v = weather.readings(spark, sf001, ["TMAX"])
    by_sql = sql_over_tables(spark, "SELECT year, count(*) AS n FROM highs GROUP BY year", highs=v)
    by_df = v.groupBy("year").count()
    assert sorted(tuple(r) for r in by_sql.collect()) == sorted(tuple(r) for r in by_df.collect())
