"""Weather jobs on invented readings with repeats, corrections, flags,
missing lows and gaps between days."""

import math

from tessera.plans import weather
from tests.tables import OBS_SCHEMA, obs, station_line, write

STATIONS = [
    (station_line("AAX00000001", 34.9999, 10.0, 100.0, "ZZ", "MARSH ONE"),),
    (station_line("AAX00000002", 35.0, 11.0, -999.9, "ZZ", "HILL TWO"),),
    (station_line("AAX00000002", 35.0, 11.0, -999.9, "ZZ", "HILL TWO", tail=" GSN"),),
    (station_line("BBX00000003", 42.0, 12.0, 5.0, "", "MARKET THREE"),),
    (station_line("BBX00000004", 42.5, 13.0, 7.0, "YY", "LAKE FOUR"),),
    ("BBX00000005  short",),
    ("",),
    ("-" * 60,),
]
COUNTRIES = [("AA Alpha Land   ",), ("BB Beta [Isles]",), ("BB Beta",), ("CC",), ("   ",)]
READINGS = [
    obs("AAX00000001", "20170101", "TMAX", 100.0),
    obs("AAX00000001", "20170101", "TMAX", 100.0),            # exact repeat
    obs("AAX00000001", "20170101", "TMIN", -50.0, 30.0),
    obs("AAX00000001", "20170102", "TMIN", 10.0),             # low delivered before the high
    obs("AAX00000001", "20170102", "TMAX", 160.0, 20.0),
    obs("AAX00000001", "20170102", "TMAX", 400.0, 40.0),      # later correction wins
    obs("AAX00000001", "20170104", "TMAX", 500.0),            # gap: not paired with the 2nd
    obs("AAX00000001", "20170104", "TMIN", 100.0),
    obs("AAX00000002", "20170101", "TMAX", 300.0),
    obs("AAX00000002", "20170101", "TMIN", -150.0, 13.0, q="X"),  # flagged low
    obs("AAX00000002", "20170102", "TMAX", 310.0),
    obs("AAX00000002", "20170102", "TMAX", 999.0, 11.0, q="S"),   # earlier flagged high, replaced
    obs("AAX00000002", "20170102", "TMIN", -80.0),
    obs("BBX00000003", "19070101", "TMAX", 100.0),
    obs("BBX00000003", "19070101", "TMIN", -300.0),
    obs("BBX00000003", "19070101", "PRCP", 12.0),
    obs("BBX00000003", "19070102", "PRCP", 0.0),
    obs("ZZX00000009", "20170101", "TMAX", 600.0),            # unlisted station
    obs("ZZX00000009", "20170101", "TMIN", 200.0),
]


def _data(spark, scratch):
    return write(spark, scratch, {
        "stations": (STATIONS, "line string"),
        "countries": (COUNTRIES, "line string"),
        "observations": (READINGS, OBS_SCHEMA),
    })


def test_station_parsing_rules(spark, scratch):
    data = _data(spark, scratch)
    st = {r["station_id"]: r for r in weather.station_table(spark, data).collect()}
    assert sorted(st) == ["AAX00000001", "AAX00000002", "BBX00000003", "BBX00000004"]
    assert st["AAX00000002"]["elevation"] is None and st["AAX00000002"]["gsn_flag"] == "GSN"
    assert st["BBX00000003"]["state"] is None and st["BBX00000003"]["country"] == "BB"
    rejected = weather.parse_station_lines(spark.read.parquet(f"{data}/stations.parquet"))[1].count()
    assert rejected == 3


def test_country_parsing_rules(spark, scratch):
    data = _data(spark, scratch)
    got = {r["code"]: r["name"] for r in weather.country_table(spark, data).collect()}
    assert got == {"AA": "Alpha Land", "BB": "Beta [Isles]"}


def test_current_readings_apply_corrections_and_flags(spark, scratch):
    data = _data(spark, scratch)
    cur = {(r["station_id"], str(r["day"]), r["obs_type"]): r["value"] for r in weather.readings(spark, data).collect()}
    assert cur[("AAX00000001", "2017-01-02", "TMAX")] == 400.0
    assert ("AAX00000002", "2017-01-01", "TMIN") not in cur
    assert cur[("AAX00000002", "2017-01-02", "TMAX")] == 310.0
    assert len(cur) == 15


def test_largest_daily_range_and_names(spark, scratch):
    data = _data(spark, scratch)
    rows = weather.largest_daily_range(spark, data).collect()
    assert [(r["station_id"], r["range"], r["station_name"]) for r in rows] == [("BBX00000003", 400.0, "MARKET THREE"),
                                                                             ("ZZX00000009", 400.0, None)] or \
        sorted((r["station_id"], r["range"]) for r in rows) == [("AAX00000001", 400.0), ("BBX00000003", 400.0),
                                                                ("ZZX00000009", 400.0)]
    assert all(r["range"] == 400.0 for r in rows) and len(rows) == 3


def test_largest_daily_jump_needs_consecutive_days(spark, scratch):
    data = _data(spark, scratch)
    got = {r["station_id"]: (str(r["day"]), r["rise"]) for r in weather.largest_daily_jump(spark, data).collect()}
    assert got == {"AAX00000001": ("2017-01-02", 300.0), "AAX00000002": ("2017-01-02", 10.0)}


def test_latitude_bands_close_at_35_and_42(spark, scratch):
    data = _data(spark, scratch)
    got = {r["band"]: r["n"] for r in weather.latitude_band_variability(spark, data).collect()}
    assert got == {"south": 3, "middle": 3}


def test_daily_range_histogram_keeps_top_edge(spark, scratch):
    data = _data(spark, scratch)
    got = {r["bin"]: r["count"] for r in weather.daily_range_histogram(spark, data).collect()}
    assert got[19] == 5 and got[7] == 1 and sum(got.values()) == 6 and len(got) == 20


def test_silent_and_search(spark, scratch):
    data = _data(spark, scratch)
    assert [r["station_id"] for r in weather.silent_stations(spark, data).collect()] == ["BBX00000004"]
    found = {r["station_id"]: (r["readings"], r["tmax_days"], r["prcp_days"])
             for r in weather.station_name_search(spark, data).collect()}
    assert found == {"AAX00000001": (6, 3, 0), "BBX00000003": (4, 1, 2)}


def test_peak_temperature_names_country(spark, scratch):
    data = _data(spark, scratch)
    rows = weather.peak_temperature(spark, data).collect()
    assert [(r["station_id"], r["celsius"], r["country_name"]) for r in rows] == [("ZZX00000009", 60.0, None)]


def test_weather_summary_wet_and_dry(spark, scratch):
    data = _data(spark, scratch)
    got = {r["station_id"]: r for r in weather.station_weather_summary(spark, data).collect()}
    b = got["BBX00000003"]
    assert str(b["wettest_day"]) == "1907-01-01" and math.isclose(b["wet_share"], 0.5)
    assert b["mean_high_wet"] == 100.0 and b["mean_high_dry"] is None


def test_ingest_observations_rerun_is_identical(spark, scratch):
    data = _data(spark, scratch)
    first = sorted(tuple(r) for r in weather.ingest_observations(spark, data, f"{scratch}/a").collect())
    again = sorted(tuple(r) for r in weather.ingest_observations(spark, data, f"{scratch}/b").collect())
    assert first == again and len(first) == 15


def test_ingest_observations_in_two_runs_equals_one(spark, sf001, scratch):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    early = obs.where("source_file < '1960'")
    late = obs.where("source_file >= '1960'")
    early.write.parquet(f"{scratch}/early/observations.parquet")
    late.write.parquet(f"{scratch}/late/observations.parquet")
    once = sorted(tuple(r) for r in weather.ingest_observations(spark, sf001, f"{scratch}/once").collect())
    weather.ingest_observations(spark, f"{scratch}/late", f"{scratch}/first")
    both = weather.ingest_observations(spark, f"{scratch}/early", f"{scratch}/second", previous=f"{scratch}/first")
    assert sorted(tuple(r) for r in both.collect()) == once
    again = weather.ingest_observations(spark, sf001, f"{scratch}/again", previous=f"{scratch}/once")
    assert sorted(tuple(r) for r in again.collect()) == once
