"""County, survey and post jobs on small made-up tables, and the operators
that they share."""

import math
import random

import numpy as np
import pytest

from tessera.operators.held_out import predict_from_other_groups
from tessera.operators.nearest import nearest
from tessera.plans import elections, survey, tweets, unemployment
from tests.tables import TWEET_COLUMNS, write

VALUES = "series_id string, year int, period string, value double, footnote_code string"
VOTES = "combined_fips string, state_abbr string, county_name string, total_votes double, per_dem double, per_gop double"


def test_seasonal_swing_is_taken_out(spark, scratch):
    season = [6, 5, 4, 3, 2, 1, 1, 2, 3, 4, 5, 6]
    area = "CN0100100000000"
    rows = [(f"LAU{area}03  ", y, f"M{m + 1:02}", 10.0 + season[m], None) for y in (2005, 2006, 2007) for m in range(12)]
    rows += [rows[0], (f"LAU{area}03", 2005, "M13", 99.0, None), (f"LAS{area}03", 2005, "M02", 7.0, None),
             ("LAUCN010030000000003", 2005, "M01", 5.0, None), ("LAUCN010030000000003", 2005, "M02", None, None)]
    folder = write(spark, scratch, {"la_values": (rows, VALUES)})
    got = sorted(map(tuple, unemployment.seasonally_adjusted_rates(spark, folder).collect()))
    assert len(got) == 37
    assert [r[4] for r in got[:36]] == pytest.approx([13.5] * 36)
    assert [r[3] is None for r in got[:36]] == [True] * 6 + [False] * 24 + [True] * 6
    assert [r[5] for r in got[:3]] == [None, 7.0, None]
    assert got[36][2:] == (5.0, None, None, None)


def test_turnout_correlations(spark, scratch):
    values, votes = [], []
    for code, rate, force, cast, dem in [("01001", 2.0, 100.0, 20.0, 0.5), ("01003", 4.0, 100.0, 40.0, 0.4),
                                         ("10005", 6.0, 50.0, 30.0, 0.3), ("10007", 9.0, 0.0, 5.0, 0.9)]:
        values += [(f"LAUCN{code}0000000003 ", 2016, "M11", rate, None), (f"LAUCN{code}0000000006", 2016, "M11", force, None)]
        votes.append((str(int(code)), "AA", "x", cast, dem, 0.5))
    folder = write(spark, scratch, {"la_values": (values, VALUES), "county_votes": (votes, VOTES)})
    got = {r[0]: r[1:] for r in elections.turnout_correlations(spark, folder).collect()}
    assert got == {"unemployment_rate": (3, pytest.approx(1)), "per_dem": (3, pytest.approx(-1)), "per_gop": (3, None)}


@pytest.mark.parametrize("size", [0, 1, 4, 120])
def test_nearest_equals_all_distances(spark, scratch, size):
    rng = random.Random(size)
    points = [(f"p{i:03}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(size // 4)]
    points += [(f"q{i:03}", rng.uniform(40, 42), rng.uniform(179, 181) % 360 - 360 * (i % 2)) for i in range(size // 4)]
    points += [(f"r{i:03}", 10.0, 20.0) for i in range(size - len(points))]

    def metres(a, b):
        x, y, u, v = map(math.radians, (a[1], a[2], b[1], b[2]))
        half = math.sin((x - u) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((y - v) / 2) ** 2
        return round(2 * 6371000 * math.asin(min(1, math.sqrt(half))))
    expected = [(a[0], b, d) for a in points
                for d, b in sorted((metres(a, b), b[0]) for b in points if b is not a)[:5]]
    df = spark.createDataFrame(points, "id string, latitude double, longitude double")
    assert sorted(map(tuple, nearest(df, "id", 5, f"{scratch}/near").collect())) == sorted(expected)


def test_predictions_come_from_other_groups(spark):
    rng = np.random.default_rng(1)
    rows = [(f"G{i % 6}", float(x), None if i % 9 == 0 else float(z), 0.2 + 0.5 * float(x))
            for i, (x, z) in enumerate(rng.random((120, 2)))]
    schema = "g string, x double, z double, y double"

    def predicted(data):
        df = spark.createDataFrame(data, schema)
        return {r["x"]: r["fit"] for r in predict_from_other_groups(df, "g", ["x", "z"], "y", "fit").collect()}
    plain = predicted(rows)
    assert max(abs(plain[x] - y) for _, x, _, y in rows) < 0.02
    changed = predicted([(g, x, z, 9.0 if g == "G2" else y) for g, x, z, y in rows])
    assert all((changed[x] == pytest.approx(plain[x], abs=1e-12)) == (g == "G2") for g, x, _, _ in rows)
    assert set(predicted([r for r in rows if r[0] == "G1"]).values()) == {None}


def test_health_prevalence(spark, scratch):
    fields = ["SEQNO:10", "_LLCPWT:4", "GENHLTH:1", "PHYSHLTH:2", "MENTHLTH:2", "POORHLTH:2", "_STATE:2", "SEX:1", "_AGEG5YR:2"]
    layout, start = [], 1
    for name, length in (f.split(":") for f in fields):
        layout.append((name, start, int(length)))
        start += int(length)
    lines = ["0000000001" " 3.0" "4" "88" "88" "  " " 1" "1" " 5", "0000000002" " 1.0" "1" "14" "13" "99" " 1" " " " 5",
             "0000000003" " 0.0" "5" "30" "30" "30" " 1" "1" " 5", "0000000004" "    " "5" "30" "30" "30" " 1" "1" " 5"]
    folder = write(spark, scratch, {"survey_layout": (layout, "name string, start int, length int"),
                                    "survey_lines": ([(x,) for x in lines], "line string")})
    got = {tuple(r)[:3]: tuple(r)[3:] for r in survey.health_prevalence_report(spark, folder).collect()}
    assert len(got) == 16
    # Three quarters of the weight are in poor health: sqrt((3 / 4)^2 + (3 / 4)^2) / 4.
    assert got["all", 0, "GENHLTH"] == (2, 0.75, pytest.approx(math.sqrt(2) * 0.75 / 4))
    assert got["state", 1, "PHYSHLTH"] == (2, 0.25, pytest.approx(math.sqrt(2) * 0.75 / 4))
    assert got["age", 5, "MENTHLTH"] == (2, 0.0, 0.0)
    assert got["all", 0, "POORHLTH"] == (1, 0.0, 0.0)
    assert got["sex", 1, "GENHLTH"] == (1, 1.0, 0.0)


def test_category_key_terms(spark, scratch):
    def post(i, category, content):
        values = dict.fromkeys(TWEET_COLUMNS, "1") | {
            "tweet_id": i, "content": content, "publish_date": "1/2/2017 10:00", "account_category": category}
        return tuple(values[c] for c in TWEET_COLUMNS)
    rows = [post(1, "A", "Rain rain @sun HTTPS://t.co/sun"), post(2, "A", "rain, 42"), post(3, "B", "sun"), post(4, "B", None),
            post(5, None, "rain")]
    schema = ", ".join(f"{c} {'long' if c == 'tweet_id' else 'string'}" for c in TWEET_COLUMNS)
    folder = write(spark, scratch, {"tweets": (rows, schema)})
    got = sorted(map(tuple, tweets.category_key_terms(spark, folder).collect()))
    assert [r[:4] for r in got] == [("A", 1, "rain", 2), ("A", 2, "42", 1), ("B", 1, "sun", 1)]
    assert got[0][4] == pytest.approx(math.log(2.5 * 2.5 / 0.25) / math.sqrt(2 / 2.5 + 2 / 0.5))
