"""Plan checks: the jobs run inside the JVM (no Python evaluation nodes),
never pair every row with every row, and reduce before shuffling."""

import inspect

import pytest

from tessera.plans import countries, delivered, elections, quiz, survey, tweets, unemployment, wages, weather

MODULES = (countries, delivered, weather, unemployment, elections, wages, tweets, quiz, survey)
SKIP = {"readings", "station_table", "country_table", "series_values", "areas", "county_rates", "posts",
        "typed_votes", "typed_wages", "annual_rate_table", "cluster_rows", "answers", "county_annual_measure",
        "matched_counties", "responses", "schooling", "postcode_places", "admissions_classifier_comparison", "health_linear_fit", "health_regression_sweep",
        "survey_classifier_comparison", "survey_class_comparison", "survey_health_classes", "health_report"}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _jobs():
    out = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and name not in SKIP \
                    and not name.startswith("_"):
                out.append((module, name))
    return out


@pytest.mark.parametrize("module,name", _jobs(), ids=[n for _, n in _jobs()])
def test_plan_has_no_pairing_or_python(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_current_readings_reduce_before_the_shuffle(spark, sf001):
    df = weather.readings(spark, sf001, ["TMAX"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning(station_id")
    assert "partial_max(struct(loaded_at" in plan[exchange:]
    assert "PushedFilters: [IsNotNull(obs_type), EqualTo(obs_type,TMAX)]" in plan


def test_language_share_does_not_read_the_text(spark, sf001):
    plan = tweets.tweet_language_share(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any("content:" in line for line in schemas)


def test_daily_jump_reads_observations_once(spark, sf001):
    plan = weather.largest_daily_jump(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
