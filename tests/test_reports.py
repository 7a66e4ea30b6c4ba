"""Each whole-job report agrees with the single jobs it summarises (sf0.01)."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.plans import elections, quiz, survey, tweets, unemployment, wages, weather


def _answers(df):
    return {r["question"]: r["answer"] for r in df.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_climate_history_report(spark, sf001, scratch):
    got = _answers(weather.climate_history_report(spark, sf001, f"{scratch}/r"))
    assert _close(got["largest_daily_range"], weather.largest_daily_range(spark, sf001).collect()[0]["range"])
    spreads = weather.yearly_temperature_range(spark, sf001).where("rank = 1").collect()
    assert _close(got["largest_yearly_spread"], spreads[0]["spread"])
    assert got["common_stations"] == weather.common_stations(spark, sf001).count()
    bands = {r["band"]: r["sd_pop"] for r in weather.latitude_band_variability(spark, sf001).collect()}
    for band in ("south", "middle", "north"):
        assert _close(got[f"sd_{band}"], bands.get(band))
    trend = sorted((r["year"], r["mean_celsius"]) for r in weather.yearly_temperature_trend(spark, sf001).collect())
    assert _close(got["warming_all_c"], trend[-1][1] - trend[0][1])
    panel = sorted((r["year"], r["mean_celsius"]) for r in weather.balanced_panel_trend(spark, sf001).collect())
    assert _close(got["warming_panel_c"], panel[-1][1] - panel[0][1])


def test_station_year_report(spark, sf001, scratch):
    got = _answers(weather.station_year_report(spark, sf001, 2017, f"{scratch}/r"))
    assert set(got) == {"stations_in_state", "state_stations_reporting", "silent_stations", "peak_tmax_c",
                        "peak_prcp_mm", "largest_jump", "rain_heat_corr"}
    counts = {r["state"]: r["station_count"] for r in weather.state_station_counts(spark, sf001).collect()}
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    assert got["stations_in_state"] == top[1]
    reads = weather.readings(spark, sf001, ["TMAX"], ["2017"]).agg(F.max("value")).collect()[0][0]
    assert _close(got["peak_tmax_c"], reads / 10.0)


def test_unemployment_report(spark, sf001, scratch):
    got = _answers(unemployment.unemployment_report(spark, sf001, 2017, f"{scratch}/r"))
    assert got["peak_unemployed"] == unemployment.peak_unemployed(spark, sf001).collect()[0]["value"]
    assert got["value_rows"] == unemployment.series_values(spark, sf001).count()


def test_election_report(spark, sf001, scratch):
    got = _answers(elections.election_report(spark, sf001, 2016, f"{scratch}/r"))
    shares = elections.vote_majority_shares(spark, sf001).collect()[0]
    assert _close(got["gop_majority_share"], shares["gop_majority"])
    assert _close(got["gop_40_to_60"], shares["gop_40_to_60"])
    corr = elections.vote_unemployment_correlation(spark, sf001).collect()[0]
    assert got["matched_counties"] == corr["matched"] and _close(got["dem_rate_corr"], corr["dem_rate_corr"])


def test_quiz_report(spark, sf001, scratch):
    got = _answers(quiz.quiz_report(spark, sf001, f"{scratch}/r"))
    types = {r["question_type"]: r["rate"] for r in quiz.quiz_eventual_success(spark, sf001).collect()}
    for t, rate in types.items():
        assert _close(got[f"success_rate_type_{t}"], rate)
    leaders = quiz.quiz_top_users(spark, sf001).collect()
    top = max(r["correct_answers"] for r in leaders)
    assert got["top_user_correct"] == top
    assert got["top_user_count"] == sum(1 for r in leaders if r["rank"] == 1)
    assert _close(got["mean_attempts_per_user"], got["attempts"] / got["users"])


@pytest.mark.parametrize("section", ["level", "common", "paying"])
def test_wage_report_sections(spark, sf001, scratch, section):
    rows = wages.wage_report(spark, sf001, f"{scratch}/r").where(F.col("section") == section).collect()
    got = {r["item"]: r["value"] for r in rows}
    if section == "level":
        want = {r["agglvl_code"]: r["rows"] for r in wages.wage_level_counts(spark, sf001).collect()}
    elif section == "common":
        want = {r["industry_code"]: r["rows"] for r in wages.most_common_industries(spark, sf001).collect()}
    else:
        want = {r["industry_code"]: r["total_wages"] for r in wages.top_paying_industries(spark, sf001).collect()}
    assert got == {k: float(v) for k, v in want.items()}


def test_health_report_sections(spark, sf001, scratch):
    rows = survey.health_report(spark, sf001, f"{scratch}/r").collect()
    by = {(r["section"], r["item"]): r["value"] for r in rows}
    top = survey.top_health_correlates(spark, sf001).collect()
    for r in top:
        assert _close(by[("top", f"{r['target']}_{r['rank']}")], r["correlation"])
    screen = {r["field"]: r["missing_share"] for r in survey.survey_missing_screen(spark, sf001).collect()
              if r["flagged"]}
    assert {k[1]: v for k, v in by.items() if k[0] == "screen"} == pytest.approx(screen)
    assert sum(1 for k in by if k[0] == "fit") == 12


def test_tweet_corpus_report_sections(spark, sf001, scratch):
    rows = tweets.tweet_corpus_report(spark, sf001, f"{scratch}/r").collect()
    by = {(r["section"], r["item"]): r["value"] for r in rows}
    lang = {r["language"]: r["posts"] for r in tweets.tweet_language_share(spark, sf001).collect()}
    assert {k[1]: v for k, v in by.items() if k[0] == "language"} == {k: float(v) for k, v in lang.items()}
    dup = tweets.tweet_duplicate_share(spark, sf001).collect()[0]["duplicate_share"]
    assert _close(by[("duplicates", "duplicate_share")], dup)
    reg = {r["term"]: r["estimate"] for r in tweets.tweet_category_regression(spark, sf001).collect()}
    for term, value in reg.items():
        assert _close(by[("regression", term)], value)
    assert sum(1 for k in by if k[0] == "correlation") == 8
