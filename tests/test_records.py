"""Versions, faults and warming from small made-up readings."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import records
from tests.tables import OBS_SCHEMA, obs, ts, write


def day(text):
    return dt.datetime.strptime(text, "%Y%m%d").date()


def test_reading_history(spark, scratch):
    rows = [obs("S", "20170101", "TMAX", 10.0, 1), obs("S", "20170101", "TMAX", 10.0, 1), obs("S", "20170101", "TMAX", 9.0, 1),
            obs("S", "20170101", "TMAX", 10.0, 2), obs("S", "20170101", "TMAX", 10.0, 3, q="D"),
            obs("S", "20170101", "TMAX", 12.0, 5), obs("S", "20170101", "TMAX", 10.0, 6)]
    undated = ("S", "2017", "TMIN", 1.0, None, None, "X", None, "2017.csv", ts("20170101", 1))
    folder = write(spark, scratch, {"observations": ([*rows, undated], OBS_SCHEMA)})
    history = records.reading_history(spark, folder)
    at = [ts("20170101", h) for h in (1, 3, 5, 6)]
    assert sorted((r["day"], r["version"], r["value"], r["q_flag"], r["valid_from"], r["valid_to"]) for r in history.collect()) == [
        ("2017", 1, 1.0, None, at[0], None),
        ("20170101", 1, 10.0, None, at[0], at[1]), ("20170101", 2, 10.0, "D", at[1], at[2]),
        ("20170101", 3, 12.0, None, at[2], at[3]), ("20170101", 4, 10.0, None, at[3], None)]
    then = records.readings_as_of(history, F.lit("2017-01-01 05:00:00").cast("timestamp_ntz"))
    assert sorted(r["value"] for r in then.collect()) == [1.0, 12.0]


def test_reading_quality_checks(spark, scratch):
    rows = [obs("A", d, "TMAX", v) for d, v in [
        ("20161231", 0.0), ("20170101", 250.0), ("20170102", 0.0), ("20170104", 400.0), ("20170105", 0.0)]]
    rows += [obs("A", "20170102", "TMIN", 1.0), obs("A", "20170105", "PRCP", -1.0), obs("A", "20170105", "SNOW", -1.0),
             obs("B", "20170105", "TOBS", 578.0, q="G"), obs("B", "20170106", "TOBS", 577.0),
             obs("B", "20170107", "TOBS", 5.0, 1, q="G"), obs("B", "20170107", "TOBS", 5.0, 2)]
    undated = ("B", "2017", "TMIN", 1.0, None, None, "X", None, "2017.csv", ts("20170101"))
    folder = write(spark, scratch, {"observations": ([*rows, undated], OBS_SCHEMA)})
    got = records.reading_quality_checks(spark, folder, f"{scratch}/out")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A", day("20170101"), "TMAX", 250.0, None, False, False, True),
        ("A", day("20170102"), "TMAX", 0.0, None, False, True, False),
        ("A", day("20170102"), "TMIN", 1.0, None, False, True, False),
        ("A", day("20170105"), "PRCP", -1.0, None, True, False, False),
        ("B", day("20170105"), "TOBS", 578.0, "G", True, False, False)]
    parted = spark.read.parquet(f"{scratch}/out").groupBy("accepted").count().collect()
    assert dict(map(tuple, parted)) == {"true": 6, "false": 6}


def test_warming_is_the_least_squares_fit(spark, scratch):
    rng = np.random.default_rng(3)
    rows, cells = [], []
    for year in range(2000, 2009):
        for station in range(5):
            for month in (1, 7):
                if rng.random() < 0.6:
                    for d in range(1, 1 + rng.integers(1, 4)):
                        high = float(rng.integers(-50, 300) + 40 * station)
                        rows += [obs(f"S{station}", f"{year}{month:02}{d:02}", k, v) for k, v in (("TMAX", high), ("TMIN", high - 30))]
                        cells.append(((station, month), year, (2 * high - 30) / 20))
    # A station alone in its years, and a day without a low.
    rows += [obs("X", f"{y}0101", k, 10.0) for y in (2010, 2011) for k in ("TMAX", "TMIN")] + [obs("X", "20120101", "TMAX", 1.0)]
    folder = write(spark, scratch, {"observations": (rows, OBS_SCHEMA)})
    got = {r["year"]: r for r in records.station_adjusted_warming(spark, folder).collect()}

    groups, years = sorted({c[0] for c in cells}), sorted({c[1] for c in cells})
    design = np.zeros((len(cells), len(groups) + len(years)))
    for i, (group, year, _) in enumerate(cells):
        design[i, groups.index(group)] = design[i, len(groups) + years.index(year)] = 1
    fit = np.linalg.lstsq(design, np.array([c[2] for c in cells]), rcond=None)[0][len(groups):]
    assert sorted(got) == [*years, 2010, 2011]
    assert [got[y]["warming_celsius"] for y in years] == pytest.approx(list(fit - fit[0]), abs=1e-9)
    assert got[years[0]]["warming_celsius"] == 0
    assert [tuple(got[y])[1:] for y in (2010, 2011)] == [(1, 1, None)] * 2


def test_empty_tables(spark, scratch):
    folder = write(spark, scratch, {"observations": ([], OBS_SCHEMA)})
    for job in (records.reading_history, records.reading_quality_checks, records.station_adjusted_warming):
        assert job(spark, folder).collect() == []
