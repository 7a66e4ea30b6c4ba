"""Survey, tweet, unemployment, vote and quiz jobs on invented rows."""

import datetime as dt
import math
import threading

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tessera.plans import elections, quiz, survey, tweets, unemployment
from tests.tables import ANSWER_SCHEMA, TWEET_COLUMNS, write

LAYOUT = [(1, "SEQNO", 4), (5, "GENHLTH", 1), (6, "PHYSHLTH", 2), (8, "INCOME2", 2), (11, "_PHYS14D", 1),
          (12, "_RFHLTH", 1), (13, "WEIGHT2", 4)]


def _survey(spark, scratch, lines):
    return write(spark, scratch, {"survey_layout": (LAYOUT, "start int, name string, length int"),
                                  "survey_lines": ([(x,) for x in lines], "line string")})


def test_survey_parsing_codes_and_short_lines(spark, scratch):
    # Made-up responses: non-answer codes, 88 days, short and repeated lines.
    lines = ["000128877 921234", "000239999  2", "0003188", "0003188 1", "00x41", "12"]
    data = _survey(spark, scratch, lines)
    wide = {r["seqno"]: r for r in survey.responses(spark, data).collect()}
    assert sorted(wide) == ["0001", "0002", "0003"]
    assert wide["0001"]["GENHLTH"] == 2.0 and wide["0001"]["PHYSHLTH"] == 88.0 and wide["0001"]["INCOME2"] is None
    assert wide["0001"]["WEIGHT2"] == 1234.0
    assert wide["0001"]["_PHYS14D"] is None and wide["0001"]["_RFHLTH"] == 2.0
    assert wide["0002"]["GENHLTH"] == 3.0 and wide["0002"]["PHYSHLTH"] is None and wide["0002"]["_RFHLTH"] == 2.0
    assert wide["0003"]["INCOME2"] == 1.0 and wide["0003"]["WEIGHT2"] is None
    screen = {r["field"]: r for r in survey.survey_missing_screen(spark, data).collect()}
    assert screen["PHYSHLTH"]["missing"] == 1 and screen["WEIGHT2"]["missing"] == 2
    assert screen["WEIGHT2"]["flagged"] and not screen["GENHLTH"]["flagged"]
    long = survey.ingest_survey(spark, data, f"{scratch}/out").count()
    assert long == 3 * (len(LAYOUT) - 1)


def test_health_classifiers_are_fitted_at_the_same_time(spark, scratch, monkeypatch):
    meet = threading.Barrier(2)

    class Meeting:
        def fit(self, rows):
            meet.wait(timeout=60)
            return LogisticRegression(maxIter=5).fit(rows)

    models = {"first": Meeting(), "boosted_trees": LogisticRegression(maxIter=5), "second": Meeting()}
    monkeypatch.setattr(survey, "multiclass_classifiers", lambda *_: models)
    monkeypatch.setattr(survey, "target_features", lambda _: ["PHYSHLTH"])
    # Made-up responses: the level of health follows from the number of days.
    data = _survey(spark, scratch, [f"{i:04d}{i % 2 + 1}{i % 2 * 10 + 10}" for i in range(1, 80)])
    got = [tuple(r) for r in survey.survey_class_comparison(spark, data).collect()]
    assert got == [(name, 1.0, 1.0, "ok") for name in models]


def test_models_read_lines_that_were_cut_once(spark, scratch):
    # Made-up responses: all give ten days.
    data = _survey(spark, scratch, [f"{i:04d}{i % 5 + 1}10" for i in range(1, 60)])
    parts = survey._split_features(survey.responses(spark, data), F.col("GENHLTH") - 1, ["PHYSHLTH"])
    for part in parts:
        assert part.inputFiles() and not any("survey_lines" in file for file in part.inputFiles())
    assert sum(part.count() for part in parts) == 59


def test_train_test_split_is_md5_keyed(spark, scratch):
    import hashlib
    lines = [f"{i:04d}1" for i in range(1, 60)]
    data = _survey(spark, scratch, lines)
    got = {r["seqno"]: r["part"] for r in survey.survey_train_test_split(spark, data).collect()}
    for seq, part in got.items():
        h = int(hashlib.md5(seq.encode()).hexdigest()[:8], 16)
        assert part == ("test" if h % 5 == 0 else "train")


def _tweet(tid, shard, author, region="R", lang="English", pub="1/2/2017 3:04", harv="1/3/2017 3:04",
           counts=("1", "2", "3"), cat="RightTroll", acct="Right", content="hello #Tag"):
    """A post row as read from a shard (made up for the tests)."""
    return (tid, shard, author, f"name{author}", content, region, lang, pub, harv, *counts, None, acct, "0", cat, None)


TWEET_SCHEMA = ", ".join(f"{c} {'long' if c == 'tweet_id' else 'string'}" for c in TWEET_COLUMNS)


def test_tweet_cleaning_and_counts(spark, scratch):
    rows = [
        _tweet(1, "handles_2.csv", "a1"), _tweet(1, "handles_1.csv", "a1"),            # repeat in two shards
        _tweet(2, "handles_1.csv", "a1", region=None, pub="junk"),
        _tweet(3, "handles_3.csv", "a2", counts=("1", "x2", "3"), content="slid #Other"),  # slid columns
        _tweet(4, "handles_3.csv", "a2", lang="Russian", pub="12/31/2016 23:59", content="#TAG and #tag2"),
    ]
    data = write(spark, scratch, {"tweets": (rows, TWEET_SCHEMA)})
    posts = {r["tweet_id"]: r for r in tweets.posts(spark, data).collect()}
    assert sorted(posts) == [1, 2, 4] and posts[1]["source_file"] == "handles_1.csv"
    assert posts[2]["publish_time"] is None and posts[4]["publish_time"] == dt.datetime(2016, 12, 31, 23, 59)
    dup = tweets.tweet_duplicate_share(spark, data).collect()[0]
    assert (dup["rows"], dup["distinct_ids"], dup["cross_shard_ids"], dup["exact_repeats"]) == (5, 4, 1, 0)
    tags = {r["hashtag"]: r["estimated_count"] for r in tweets.approx_content_terms(spark, data).collect()}
    assert tags == {"#tag": 3, "#tag2": 1}
    lang = {r["language"]: r["posts"] for r in tweets.tweet_language_share(spark, data).collect()}
    assert lang == {"English": 2, "Russian": 1}
    authors = {r["external_author_id"]: r for r in tweets.tweet_author_activity(spark, data).collect()}
    assert authors["a1"]["posts"] == 2 and authors["a1"]["active_days"] == 1
    matrix = tweets.tweet_feature_correlations(spark, data).collect()
    assert len(matrix) == 64
    cells = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in matrix}
    assert cells[("language", "language")] == 1.0 and cells[("followers", "followers")] is None
    assert cells[("language", "updates")] == cells[("updates", "language")]


def _series(area, measure, seasonal="U"):
    return f"LA{seasonal}{area}{measure:02d}  "


def test_unemployment_decoding_and_weighting(spark, scratch):
    # Made-up areas and series values.
    areas = [("F", "CN0100100000000", "One County, AA", 1, "T", "1"),
             ("F", "CN0100200000000", "Two County, AA", 1, "T", "2"),
             ("G", "CT0100300000000", "Big city, AA", 1, "T", "3"),
             ("G", "CT0100400000000", "No comma city", 1, "T", "4")]
    values = []
    for area, unemployed, force in (("CN0100100000000", 10.0, 100.0), ("CN0100200000000", 30.0, 0.0)):
        values += [(_series(area, 4), 2017, "M13", unemployed, None), (_series(area, 6), 2017, "M13", force, None),
                   (_series(area, 3), 2017, "M13", 100 * unemployed / force if force else None, None)]
    values.append(values[0])
    data = write(spark, scratch, {
        "la_areas": (areas, "area_type_code string, area_code string, area_text string, display_level int, "
                            "selectable string, sort_sequence string"),
        "la_values": (values, "series_id string, year int, period string, value double, footnote_code string"),
        "la_series": ([], "series_id string, area_type_code string, area_code string, measure_code int, "
                          "seasonal string, srd_code string, series_title string, footnote_codes string, "
                          "begin_year int, begin_period string, end_year int")})
    cities = {r["state"]: r["cities"] for r in unemployment.large_city_count(spark, data).collect()}
    assert cities == {"AA": 1, None: 1}
    w = unemployment.weighted_unemployment_rate(spark, data).collect()
    assert [(r["state"], r["counties"], r["weighted_rate"], r["mean_rate"]) for r in w] == [("AA", 1, 10.0, 10.0)]
    described = {r["measure_code"]: r["rows"] for r in unemployment.unemployment_describe(spark, data).collect()}
    assert described == {3: 2, 4: 2, 6: 2}


def test_votes_typing_and_bands(spark, scratch):
    # Made-up county results with shares exactly on band edges.
    rows = [(50.0, 40.0, 100.0, 0.5, 0.4, "1,010", "10.00%", "AA", "One County", "1001"),
            (30.0, 60.0, 100.0, 0.3, 0.6, "30", "30.00%", "AA", "Two County", "01002"),
            (20.0, 61.0, 100.0, 0.2, 0.61, "41", "41.00%", "BB", "One County", "2001")]
    schema = ("votes_dem double, votes_gop double, total_votes double, per_dem double, per_gop double, "
              "diff string, per_point_diff string, state_abbr string, county_name string, combined_fips string")
    data = write(spark, scratch, {"county_votes": (rows, schema)})
    typed = {r["fips"]: r for r in elections.typed_votes(spark, data).collect()}
    assert typed[1001]["margin"] == 1010.0 and typed[1002]["point_diff"] == 30.0
    s = elections.vote_majority_shares(spark, data).collect()[0]
    assert s["dem_majority"] == 0.0 and math.isclose(s["gop_majority"], 2 / 3)
    assert math.isclose(s["gop_40_to_60"], 2 / 3) and math.isclose(s["gop_above_60"], 1 / 3)


def test_quiz_attempts_and_ties(spark, scratch):
    t = dt.datetime(2017, 1, 1, 10, 0, 0)
    # Made-up answer log: retries, an exact repeat, a missing time and tied leaders.
    rows = [(1, 10, 100, 0, 0, t), (1, 10, 100, 0, 1, t + dt.timedelta(minutes=1)),
            (1, 10, 100, 0, 1, t + dt.timedelta(minutes=1)), (1, 10, 101, 0, 1, None),
            (1, 10, 101, 0, 0, t), (2, 10, 100, 0, 1, t), (2, 11, 102, 1, 0, t), (3, 11, 102, 1, 1, t),
            (3, 11, 102, 1, 1, t + dt.timedelta(hours=1))]
    data = write(spark, scratch, {"code_answers": (rows, ANSWER_SCHEMA)})
    attempts = {(r["userid"], r["question_id"], r["attempt"]): r["first_correct"]
                for r in quiz.ingest_quiz_answers(spark, data, f"{scratch}/out").collect()}
    assert attempts[(1, 100, 2)] and not attempts[(1, 100, 1)] and attempts[(1, 101, 2)]
    tries = {r["quizid"]: (r["solved"], r["mean_tries"], r["given_up"])
             for r in quiz.attempts_to_success(spark, data).collect()}
    assert tries == {10: (3, 5 / 3, 0), 11: (1, 1.0, 1)}
    leaders = sorted((r["userid"], r["rank"]) for r in quiz.quiz_top_users(spark, data).collect())
    assert leaders == [(1, 1), (2, 3), (3, 1)]
