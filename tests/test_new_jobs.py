"""Jobs on small made-up tables, with the expected rows written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import colour_between
from tessera.plans import tweets, wages, weather
from tessera.sources.text import read_header_csv, read_typed
from tests.tables import OBS_SCHEMA, TWEET_COLUMNS, obs, station_line, write


def day(text):
    return dt.datetime.strptime(text, "%Y%m%d").date()


def test_heat_waves(spark, scratch):
    rows = [obs("S1", d, "TMAX", v) for d, v in [
        ("20070130", 250.0), ("20070131", 300.0), ("20070201", 260.0), ("20070202", 249.0),
        ("20070203", 260.0), ("20070204", 260.0), ("20070206", 260.0)]]
    rows += [obs("S2", f"2007123{i}", "TMAX", 250.0) for i in (0, 1)] + [obs("S2", "20080101", "TMAX", 251.0)]
    folder = write(spark, scratch, {"observations": (rows, OBS_SCHEMA)})
    got = sorted(tuple(r) for r in weather.heat_waves(spark, folder).select(
        "station_id", "first_day", "last_day", "days", "peak").collect())
    assert got == [("S1", day("20070130"), day("20070201"), 3, 300.0),
                   ("S2", day("20071230"), day("20080101"), 3, 251.0)]


def test_station_high_map(spark, scratch):
    rows = [obs("US000000001", "20170101", "TMAX", 0.0), obs("US000000001", "20170102", "TMAX", 200.0),
            obs("US000000001", "20160102", "TMAX", 900.0), obs("US000000009", "20170102", "TMAX", 1.0)]
    lines = [(station_line("US000000001", 40.5, -100.25, 10.0, "AA", "ONE"),)]
    folder = write(spark, scratch, {"observations": (rows, OBS_SCHEMA), "stations": (lines, "line string")})
    assert [tuple(r) for r in weather.station_high_map(spark, folder).collect()] == [
        ("US000000001", 40.5, -100.25, 2, 100.0, 0.0, 255.0, 0.0)]


def test_colour_between_stops(spark):
    stops = ((0.0, (0, 0, 255)), (10.0, (0, 200, 0)), (20.0, (100, 0, 0)))
    df = spark.createDataFrame([(-5.0,), (0.0,), (5.0,), (10.0,), (15.0,), (99.0,), (None,)], "v double")
    got = [tuple(r) for r in df.select(*colour_between(F.col("v"), stops)).collect()]
    assert got == [(0, 0, 255), (0, 0, 255), (0, 100, 127.5), (0, 200, 0), (50, 100, 0), (100, 0, 0), (None,) * 3]


def post(i, author, content, date="1/2/2017 10:00", followers="1"):
    values = dict.fromkeys(TWEET_COLUMNS, "x") | {
        "tweet_id": i, "source_file": "handles_1.csv", "external_author_id": author, "content": content,
        "publish_date": date, "following": "1", "followers": followers, "updates": "1", "retweet": "0"}
    return tuple(values[c] for c in TWEET_COLUMNS)


TWEETS = ", ".join(f"{c} {'long' if c == 'tweet_id' else 'string'}" for c in TWEET_COLUMNS)


def test_copied_posts(spark, scratch):
    rows = [post(1, "b", "Same  TEXT https://t.co/a"), post(2, "a", "same text", "1/1/2017 9:30"),
            post(3, "a", "alone"), post(4, "a", "alone"), post(5, "a", "https://x.y"), post(6, "b", " http://z ")]
    folder = write(spark, scratch, {"tweets": (rows, TWEETS)})
    assert [tuple(r) for r in tweets.copied_posts(spark, folder).collect()] == [
        ("same text", 2, 2, dt.datetime(2017, 1, 1, 9, 30), dt.datetime(2017, 1, 2, 10, 0), "a")]


def test_a_count_beyond_64_bits_is_quarantined(spark, scratch):
    folder = write(spark, scratch, {"tweets": ([post(1, "a", "t"), post(2, "a", "t", followers="9" * 20)], TWEETS)})
    out = f"{scratch}/out"
    assert tweets.ingest_tweets(spark, folder, out).count() == 1
    assert [r.tweet_id for r in spark.read.parquet(f"{out}/quarantine").collect()] == [2]


def test_wage_code_titles(spark, scratch):
    folder = write(spark, scratch, {
        "wages": ([("70", "01001", "10"), ("70", "C1", "10")], "agglvl_code string, area_fips string, industry_code string"),
        "lookups": ([("level", "70", "County"), ("area", "01001", "One"), ("area", "09", "Nine"), ("country", "x", "X")],
                    "kind string, code string, title string")})
    assert sorted(map(tuple, wages.wage_code_titles(spark, folder).collect())) == [
        ("area", "01001", "One", 1, "ok"), ("area", "09", "Nine", 0, "unused"), ("area", "C1", None, 1, "untitled"),
        ("industry", "10", None, 2, "untitled"), ("level", "70", "County", 2, "ok")]


def test_a_file_with_a_header_is_read_in_parts(spark, scratch):
    df = spark.range(40_000).selectExpr("cast(id as string) as code", "concat('a, \"', id, '\"') as b")
    df.coalesce(1).write.csv(f"{scratch}/csv", header=True, escape='"')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        read = read_header_csv(spark, f"{scratch}/csv")
        assert read.select(F.spark_partition_id()).distinct().count() > 1
        assert read.exceptAll(df).isEmpty() and read.count() == 40_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_text_with_a_header(spark, scratch):
    df = spark.createDataFrame([("007", 'a, "b"\nc', None), (" x ", "y", "1.50")], "code string, b string, c string")
    df.write.csv(f"{scratch}/csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    read = read_header_csv(spark, f"{scratch}/csv", line_breaks=True)
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, df.collect()))
    df.select("code", "c").write.csv(f"{scratch}/tsv", sep="\t", header=True, ignoreLeadingWhiteSpace=False,
                                     ignoreTrailingWhiteSpace=False)
    typed = read_typed(spark, f"{scratch}/tsv", "id string, value double")
    assert sorted(map(tuple, typed.collect())) == [(" x ", 1.5), ("007", None)]
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|malformed"):
        read_typed(spark, f"{scratch}/tsv", "id int, value double").collect()
