"""Weather station jobs: station and country lists, daily readings, and the
statistics, trends, histograms and maps built on them.

Inputs are three tables: ``stations`` (fixed-width text lines),
``countries`` ("CODE NAME" lines) and ``observations`` (one row per delivered
reading, with repeats, corrections and late arrivals). Temperatures are in
tenths of a degree Celsius and precipitation in tenths of a millimetre.

Most questions start from the *current readings*: for each (station, day,
element) the row that arrived last (ties: the larger value), left out when
that row failed a quality check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import colour_between, parse_yyyymmdd, trim_space
from tessera.operators.core import (
    competition_rank,
    histogram,
    latest_per_key,
    number_within,
    pearson_columns,
    present_in_all,
    question_rows,
    rows_at_max,
)
from tessera.operators.models import kmeans_fixed_point
from tessera.session import load_table, output_path, write_table
from tessera.sources.text import fixed_width_columns, is_number

# Fixed-width layout of a station record: (field, 1-based start, length).
STATION_LAYOUT = (
    ("station_id", 1, 11),
    ("latitude", 13, 8),
    ("longitude", 22, 9),
    ("elevation", 32, 6),
    ("state", 39, 2),
    ("name", 42, 30),
    ("gsn_flag", 73, 3),
    ("network_flag", 77, 3),
    ("wmo_id", 81, 5),
)
STATION_MIN_LENGTH = 30
UNKNOWN_ELEVATION = -999.9
READING_KEY = ("station_id", "day", "obs_type")
STATION_COLUMNS = ("station_id", "country", "latitude", "longitude", "elevation", "state",
                   "name", "gsn_flag", "network_flag", "wmo_id")
READING_COLUMNS = ("station_id", "day", "year", "obs_type", "value", "m_flag", "s_flag",
                   "obs_time", "loaded_at")
# Declared schema of the delivered readings.
OBSERVATION_SCHEMA = ("station_id string, day string, obs_type string, obs_value double, m_flag string, "
                      "q_flag string, s_flag string, obs_time string, source_file string, "
                      "loaded_at timestamp_ntz")


# ---------------------------------------------------------------- parsing


def parse_station_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw station lines into (stations, rejected lines).

    A line is valid when it has at least 30 characters and its latitude and
    longitude are numbers. For an id on several valid lines the longest line
    is kept (equal lines are one; equal lengths: the greater text).
    """
    line = F.col("line")
    raw = fixed_width_columns(line, STATION_LAYOUT)
    valid = ((F.length(line) >= STATION_MIN_LENGTH)
             & is_number(raw["latitude"]) & is_number(raw["longitude"]))
    tagged = lines.select("line", F.coalesce(valid, F.lit(False)).alias("_valid"))
    rejected = tagged.where(~F.col("_valid")).select("line")
    chosen = latest_per_key(
        tagged.where("_valid").select(raw["station_id"].alias("_id"), "line",
                                      F.length(line).alias("_len")),
        ["_id"], ["_len", "line"])
    fields = fixed_width_columns(F.col("line"), STATION_LAYOUT)
    elevation = fields["elevation"].try_cast("double")
    stations = chosen.select(
        fields["station_id"].alias("station_id"),
        F.substring(fields["station_id"], 1, 2).alias("country"),
        fields["latitude"].cast("double").alias("latitude"),
        fields["longitude"].cast("double").alias("longitude"),
        F.when(elevation != F.lit(UNKNOWN_ELEVATION), elevation).alias("elevation"),
        fields["state"].alias("state"),
        fields["name"].alias("name"),
        fields["gsn_flag"].alias("gsn_flag"),
        fields["network_flag"].alias("network_flag"),
        fields["wmo_id"].alias("wmo_id"))
    return stations, rejected


def station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed stations, one row per valid id."""
    return parse_station_lines(load_table(spark, data_dir, "stations"))[0]


def parse_country_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split "CODE NAME" lines into (code, name) rows and rejected lines.

    The code is the text before the first space and the name the rest,
    trimmed. Blank lines and lines without a space are rejected. A code on
    several lines keeps its longest name (ties: the smaller name).
    """
    line = F.col("line")
    space = F.instr(line, " ")
    valid = (trim_space(line) != "") & (space > 0)
    tagged = lines.select("line", F.coalesce(valid, F.lit(False)).alias("_valid"))
    rejected = tagged.where(~F.col("_valid")).select("line")
    pairs = tagged.where("_valid").select(
        line.substr(F.lit(1), space - 1).alias("code"),
        trim_space(line.substr(space + 1, F.length(line))).alias("name"))
    best = (pairs.groupBy("code")
            .agg(F.min(F.struct((-F.length("name")).alias("_l"), F.col("name"))).alias("_b"))
            .select("code", F.col("_b.name").alias("name")))
    return best, rejected


def country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_country_lines(load_table(spark, data_dir, "countries"))[0]


def current_readings(observations: DataFrame, elements: Sequence[str] | None = None,
                     day_prefixes: Sequence[str] | None = None, detail: bool = False) -> DataFrame:
    """The current reading per (station, day, element), flagged ones left out.

    ``elements`` and ``day_prefixes`` (such as years) narrow the scan before
    the reduction; both are parts of the key, so the result is the same as
    filtering afterwards, and Parquet can skip data for them. The flags,
    reading time and arrival time are carried through the reduction only
    with ``detail=True``, which keeps the largest shuffle narrow otherwise.
    """
    obs = observations
    if elements is not None:
        obs = obs.where(F.col("obs_type").isin(list(elements)))
    if day_prefixes is not None:
        cond = F.lit(False)
        for p in day_prefixes:
            cond = cond | F.col("day").startswith(p)
        obs = obs.where(cond)
    extra = ["m_flag", "s_flag", "obs_time"] if detail else []
    cur = latest_per_key(obs, list(READING_KEY), ["loaded_at", "obs_value"], ["q_flag", *extra])
    date = parse_yyyymmdd(F.col("day"))
    return (cur.where(F.col("q_flag").isNull())
            .select("station_id", date.alias("day"), F.year(date).alias("year"), "obs_type",
                    F.col("obs_value").alias("value"), *extra, *(["loaded_at"] if detail else []))
            .where(F.col("day").isNotNull()))


def readings(spark: SparkSession, data_dir: str, elements: Sequence[str] | None = None,
             day_prefixes: Sequence[str] | None = None, detail: bool = False) -> DataFrame:
    return current_readings(load_table(spark, data_dir, "observations", OBSERVATION_SCHEMA),
                            elements, day_prefixes, detail)


def daily_elements(reads: DataFrame, elements: Sequence[str]) -> DataFrame:
    """One row per station-day with one column per element (lower case)."""
    return (reads.where(F.col("obs_type").isin(list(elements)))
            .groupBy("station_id", "day")
            .agg(*[F.max(F.when(F.col("obs_type") == e, F.col("value"))).alias(e.lower())
                   for e in elements]))


def day_pairs(reads: DataFrame) -> DataFrame:
    """Station-days with both a high and a low."""
    d = daily_elements(reads, ["TMAX", "TMIN"])
    return d.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())


def latitude_band(lat: Column) -> Column:
    """'south' below 35, 'middle' 35 to 42 inclusive, 'north' above 42."""
    return (F.when(lat < 35, "south").when(lat <= 42, "middle")
            .when(lat > 42, "north"))


# ---------------------------------------------------------------- ingestion


def ingest_countries(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Country code lookup table, written to ``out``; rejected lines are kept
    beside it with their count."""
    out = out or output_path(spark, "countries")
    table, rejected = parse_country_lines(load_table(spark, data_dir, "countries"))
    write_table(rejected, f"{out}/rejected")
    write_table(rejected.agg(F.count(F.lit(1)).alias("rejected_lines")), f"{out}/rejected_count")
    return write_table(table, f"{out}/table")


def ingest_stations(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed station table; invalid lines are quarantined with their text."""
    out = out or output_path(spark, "stations")
    table, rejected = parse_station_lines(load_table(spark, data_dir, "stations"))
    write_table(rejected, f"{out}/quarantine")
    return write_table(table, f"{out}/table")


def merge_readings(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of delivered rows into a table of delivered rows.

    The current row of a key is the greatest by (loaded_at, obs_value), so
    the merge is a maximum: loading the same files again, in any order, gives
    the same rows.
    """
    cols = ["station_id", "day", "obs_type", "obs_value", "m_flag", "q_flag", "s_flag",
            "obs_time", "source_file", "loaded_at"]
    return latest_per_key(current.select(*cols).unionByName(batch.select(*cols)),
                          list(READING_KEY), ["loaded_at", "obs_value"],
                          ["q_flag", "m_flag", "s_flag", "obs_time", "source_file"])


def delivered_state(spark: SparkSession, previous: str) -> DataFrame:
    """The delivered-row form of an earlier ingest: its current table and its
    quarantine together hold the current row of every key seen so far."""
    table = spark.read.parquet(f"{previous}/table")
    current = table.select(
        "station_id", F.date_format("day", "yyyyMMdd").alias("day"), "obs_type",
        F.col("value").alias("obs_value"), "m_flag", F.lit(None).cast("string").alias("q_flag"), "s_flag",
        "obs_time", F.lit(None).cast("string").alias("source_file"), "loaded_at")
    held = spark.read.parquet(f"{previous}/quarantine").drop("reason")
    return current.unionByName(held.select(*current.columns))


def ingest_observations(spark: SparkSession, data_dir: str, out: str | None = None,
                        previous: str | None = None) -> DataFrame:
    """Current readings table, partitioned by year.

    All yearly files are read in one scan with a declared schema (each row
    keeps its file name) and reduced per key by the upsert rule; keys whose
    current row is flagged, and rows whose day does not parse, go to a
    quarantine table. With ``previous`` (the folder of an earlier run) the new
    files are merged into that run's rows by the same rule. Because the rule
    is a maximum, loading files again, in any order or in several runs,
    writes the same table.
    """
    out = out or output_path(spark, "observations")
    delivered = load_table(spark, data_dir, "observations", OBSERVATION_SCHEMA)
    dated = parse_yyyymmdd(F.col("day")).isNotNull()
    obs = delivered.where(dated)
    if previous is not None:
        merged = merge_readings(delivered_state(spark, previous), obs)
    else:
        merged = latest_per_key(obs, list(READING_KEY), ["loaded_at", "obs_value"],
                                ["q_flag", "m_flag", "s_flag", "obs_time", "source_file"])
    date = parse_yyyymmdd(F.col("day"))
    staged = merged.withColumn("_date", date)
    quarantine = staged.where(F.col("q_flag").isNotNull() | F.col("_date").isNull()).select(
        *merged.columns, F.when(F.col("_date").isNull(), "unparsable day")
        .otherwise("quality flag").alias("reason"))
    # Every row without a day goes to quarantine, not only the last one per key.
    quarantine = quarantine.unionByName(delivered.where(~dated).select(
        *merged.columns, F.lit("unparsable day").alias("reason")))
    write_table(quarantine, f"{out}/quarantine")
    table = staged.where(F.col("q_flag").isNull() & F.col("_date").isNotNull()).select(
        "station_id", F.col("_date").alias("day"), F.year("_date").alias("year"), "obs_type",
        F.col("obs_value").alias("value"), "m_flag", "s_flag", "obs_time", "loaded_at")
    return write_table(table, f"{out}/table", partition_by=["year"]).select(*READING_COLUMNS)


# ---------------------------------------------------------------- station lists


def state_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stations per state of the home country."""
    st = station_table(spark, data_dir)
    return (st.where(F.col("state").isNotNull()).groupBy("state")
            .agg(F.count_distinct("station_id").alias("station_count")))


def silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stations with no delivered row at all."""
    st = station_table(spark, data_dir)
    seen = load_table(spark, data_dir, "observations").select("station_id").distinct()
    return (st.join(seen, "station_id", "left_anti")
            .select("station_id", "country", "state", "name"))


def state_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: listed stations and those with a reading that year.

    The years are those with a reading of any station that has a state; the
    state-by-year grid is made by exploding the (bounded) list of years.
    """
    st = station_table(spark, data_dir).where(F.col("state").isNotNull()).select("station_id", "state")
    listed = st.groupBy("state").agg(F.count(F.lit(1)).alias("listed"))
    seen = readings(spark, data_dir).select("station_id", "year").distinct().join(st, "station_id")
    years = seen.agg(F.sort_array(F.collect_set("year"))).scalar()
    grid = listed.select("state", "listed", F.explode(years).alias("year"))
    reporting = seen.groupBy("state", "year").agg(F.count(F.lit(1)).alias("reporting"))
    joined = grid.join(reporting, ["state", "year"], "left")
    rep = F.coalesce(F.col("reporting"), F.lit(0)).cast("long")
    return joined.select("state", F.col("year").cast("int"), F.col("listed").cast("long"),
                         rep.alias("reporting"), (rep / F.col("listed")).alias("share"))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: listed stations, those with readings, and readings per station."""
    st = station_table(spark, data_dir).select("station_id", "country")
    per = readings(spark, data_dir).groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = st.join(per, "station_id", "left")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count("_n").alias("with_readings"),
        (F.count("_n") / F.count(F.lit(1))).alias("share"),
        (F.coalesce(F.sum("_n"), F.lit(0)) / F.count(F.lit(1))).alias("readings_per_station"))


def country_station_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean station coordinates per country, to place the country on a map."""
    st = station_table(spark, data_dir)
    per = st.groupBy("country").agg(F.count(F.lit(1)).alias("stations"),
                                    F.avg("latitude").alias("mean_latitude"),
                                    F.avg("longitude").alias("mean_longitude"))
    names = country_table(spark, data_dir).withColumnRenamed("code", "country")
    return per.join(names, "country", "left").select(
        "country", F.col("name").alias("country_name"), "stations", "mean_latitude", "mean_longitude")


def station_location_clusters(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Two clusters of stations by raw latitude and longitude (k-means fixed point)."""
    st = station_table(spark, data_dir).select("station_id", "latitude", "longitude")
    assigned, centres = kmeans_fixed_point(st, ["latitude", "longitude"], k)
    lat = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), F.col("cluster") + 1)
    lon = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("cluster") + 1)
    return assigned.select("station_id", F.col("cluster").cast("int"),
                           lat.cast("double").alias("centre_latitude"), lon.cast("double").alias("centre_longitude"))


def station_name_search(spark: SparkSession, data_dir: str, needle: str = "MAR") -> DataFrame:
    """Stations whose name contains ``needle`` (case-sensitive) and how many
    readings, highs and precipitation days each has."""
    st = station_table(spark, data_dir)
    match = st.where(F.col("name").contains(needle)).select("station_id", "name")
    counts = (readings(spark, data_dir).join(match.select("station_id"), "station_id", "left_semi")
              .groupBy("station_id").agg(
                  F.count(F.lit(1)).alias("readings"),
                  F.count_if(F.col("obs_type") == "TMAX").alias("tmax_days"),
                  F.count_if(F.col("obs_type") == "PRCP").alias("prcp_days")))
    joined = match.join(counts, "station_id", "left")
    return joined.select("station_id", "name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                                 for c in ("readings", "tmax_days", "prcp_days")])


# ---------------------------------------------------------------- peaks and ranges


def _peak(spark: SparkSession, data_dir: str, element: str, unit: str) -> DataFrame:
    reads = readings(spark, data_dir, [element]).select("station_id", "day", "value")
    top = rows_at_max(reads, "value")
    st = station_table(spark, data_dir).select("station_id", F.col("name").alias("station_name"))
    names = country_table(spark, data_dir)
    out = (top.join(st, "station_id", "left")
           .join(names, F.substring(top["station_id"], 1, 2) == names["code"], "left"))
    return out.select("station_id", "day", (F.col("value") / 10.0).alias(unit), "station_name",
                      F.col("name").alias("country_name"))


def peak_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest daily maximum, every tie, with station and country names."""
    return _peak(spark, data_dir, "TMAX", "celsius")


def peak_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest daily precipitation, every tie, with station and country names."""
    return _peak(spark, data_dir, "PRCP", "millimetres")


def largest_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose high minus low is the largest, all ties kept."""
    d = day_pairs(readings(spark, data_dir, ["TMAX", "TMIN"]))
    d = d.select("station_id", "day", "tmax", "tmin", (F.col("tmax") - F.col("tmin")).alias("range"))
    top = rows_at_max(d, "range")
    st = station_table(spark, data_dir).select("station_id", F.col("name").alias("station_name"))
    return top.join(st, "station_id", "left").select(
        "station_id", "day", "tmax", "tmin", "range", "station_name")


def yearly_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: highest high minus lowest low, ranked over all rows."""
    reads = readings(spark, data_dir, ["TMAX", "TMIN"])
    per = reads.groupBy("station_id", "year").agg(
        F.max(F.when(F.col("obs_type") == "TMAX", F.col("value"))).alias("max_high"),
        F.min(F.when(F.col("obs_type") == "TMIN", F.col("value"))).alias("min_low"))
    per = (per.where(F.col("max_high").isNotNull() & F.col("min_low").isNotNull())
           .withColumn("spread", F.col("max_high") - F.col("min_low")))
    ranked = competition_rank(per, "spread")
    return ranked.select("station_id", F.col("year").cast("int"), "max_high", "min_low", "spread", "rank")


def largest_daily_jump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the largest rise in daily high from one calendar day to the next.

    Each high stands for its own day and as the high before the next day, so
    one aggregate over (station, day) brings both together. It reads the
    observations once and spreads a long-reporting station over many tasks.
    """
    t = readings(spark, data_dir, ["TMAX"]).select("station_id", F.explode(F.array(
        F.struct("day", F.lit(False).alias("_earlier"), "value"),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(True).alias("_earlier"), "value"))).alias("_r"))
    own, earlier = (F.max(F.when(F.col("_earlier") == which, F.col("value"))) for which in (False, True))
    both = F.count(F.lit(1)) == 2
    rises = t.select("station_id", "_r.*").where("station_id is not null").groupBy("station_id", "day").agg(
        (own - earlier).alias("rise"), both.alias("_both")).where("_both")
    best = F.max_by(F.col("day"), F.struct(F.col("rise"), -F.unix_date("day")))
    return rises.groupBy("station_id").agg(best.alias("day"), F.max("rise").alias("rise"))


# ---------------------------------------------------------------- summaries


def station_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: hottest and wettest day, wet-day share, and mean high on
    wet and dry days (values in tenths)."""
    d = daily_elements(readings(spark, data_dir, ["TMAX", "PRCP"]), ["TMAX", "PRCP"])
    tmax, prcp = F.col("tmax"), F.col("prcp")
    late_first = -F.unix_date("day")
    return d.groupBy("station_id").agg(
        F.max_by("day", F.when(tmax.isNotNull(), F.struct(tmax, late_first))).alias("hottest_day"),
        F.max_by("day", F.when(prcp.isNotNull(), F.struct(prcp, late_first))).alias("wettest_day"),
        F.try_divide(F.count_if(prcp > 0), F.count(prcp)).alias("wet_share"),
        F.avg(F.when(prcp > 0, tmax)).alias("mean_high_wet"),
        F.avg(F.when(prcp == 0, tmax)).alias("mean_high_dry"))


def monthly_high_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, year and month: count, mean and upper median of highs.

    The upper median is the element at 0-based index floor(n / 2) of the
    sorted values, which is the discrete 50th percentile in descending order.
    """
    t = readings(spark, data_dir, ["TMAX"])
    upper = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value DESC)")
    return t.groupBy("station_id", "year", F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_high"), upper.alias("upper_median"))


def temperature_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and element (highs, lows): n, mean, sample and population deviation."""
    t = readings(spark, data_dir, ["TMAX", "TMIN"])
    return t.groupBy("year", "obs_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd_sample"), F.stddev_pop("value").alias("sd_pop"))


def common_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with a reading in every year in which any station has one."""
    out = present_in_all(readings(spark, data_dir), "station_id", "year")
    return out.select("station_id", F.col("periods").alias("years"))


def latitude_band_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation of daily highs for stations south of 35, 35 to 42, and north of 42."""
    t = readings(spark, data_dir, ["TMAX"]).select("station_id", "value")
    st = station_table(spark, data_dir).select("station_id", latitude_band(F.col("latitude")).alias("band"))
    return (t.join(st, "station_id").where(F.col("band").isNotNull()).groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd_sample"),
        F.stddev_pop("value").alias("sd_pop")))


def yearly_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily midpoint, (high + low) / 20 degrees C, per year over all station-days."""
    d = day_pairs(readings(spark, data_dir, ["TMAX", "TMIN"]))
    return d.groupBy(F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("station_days"),
        F.avg((F.col("tmax") + F.col("tmin")) / 20.0).alias("mean_celsius"))


def balanced_panel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly midpoint trend over panel stations only: those with a
    reading in every year, so the station mix does not change over time.

    Readings are summed up by station and year once; the panel and its trend
    both come from that small table, written to the shared folder."""
    high, low = (F.max(F.when(F.col("obs_type") == e, F.col("value"))) for e in ("TMAX", "TMIN"))
    days = readings(spark, data_dir).groupBy("station_id", "day").agg((high + low).alias("both"))
    years = write_table(
        days.groupBy("station_id", F.year("day").alias("year")).agg(
            F.count("both").alias("days"), F.sum("both").alias("total")), output_path(spark, "station_years"))
    panel = present_in_all(years, "station_id", "year").select("station_id")
    return years.where("days > 0").join(panel, "station_id", "left_semi").groupBy("year").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("days").alias("station_days"),
        (F.sum("total") / F.sum("days") / 20.0).alias("mean_celsius"))


def daily_range_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ranges in degrees C on bins 0, 2, ..., 40, empty bins kept."""
    d = day_pairs(readings(spark, data_dir, ["TMAX", "TMIN"]))
    ranges = d.select(((F.col("tmax") - F.col("tmin")) / 10.0).alias("range"))
    return histogram(ranges, "range", 0.0, 2.0, 20).select("bin", "lo", "hi", "count")


def decade_range_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily range histograms on shared bins, one per decade and latitude band."""
    d = day_pairs(readings(spark, data_dir, ["TMAX", "TMIN"]))
    st = station_table(spark, data_dir).select("station_id", latitude_band(F.col("latitude")).alias("band"))
    rows = d.join(st, "station_id").where(F.col("band").isNotNull()).select(
        (F.floor(F.year("day") / 10) * 10).cast("int").alias("decade"), "band",
        ((F.col("tmax") - F.col("tmin")) / 10.0).alias("range"))
    return histogram(rows, "range", 0.0, 2.0, 20, facets=["decade", "band"]).select(
        "decade", "band", "bin", "count")


def rain_heat_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily precipitation with the daily high, over all
    station-days that have both and per station. The row over all is there
    also when no station-day has both."""
    d = daily_elements(readings(spark, data_dir, ["PRCP", "TMAX"]), ["PRCP", "TMAX"])
    d = d.where(F.col("prcp").isNotNull() & F.col("tmax").isNotNull())
    stats = pearson_columns(F.col("prcp"), F.col("tmax"), "s")
    per = d.groupBy(F.col("station_id").alias("scope")).agg(*stats)
    both = per.unionByName(d.agg(*stats).withColumn("scope", F.lit("all")))
    return both.select("scope", F.col("s_n").alias("n"), F.col("s_cov").alias("covariance"),
                      F.col("s_corr").alias("correlation"))


def indexed_station_series(spark: SparkSession, data_dir: str, stations: int = 5) -> DataFrame:
    """The daily highs of the most reported stations, numbered by day so the
    series can be overlaid."""
    t = readings(spark, data_dir, ["TMAX"]).select("station_id", "day", "value")
    top = (t.groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.col("_n").desc(), F.col("station_id").asc()).limit(stations))
    chosen = t.join(top.select("station_id"), "station_id", "left_semi")
    numbered = number_within(chosen, "station_id", "day", F.year("day"))
    return numbered.select("station_id", "day", "seq", F.dayofyear("day").alias("day_of_year"),
                           (F.col("value") / 10.0).alias("celsius"))


def flagged_reading_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered rows that failed a quality check, per element and file."""
    obs = load_table(spark, data_dir, "observations")
    return obs.groupBy("obs_type", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count("q_flag").alias("flagged"),
        (F.count("q_flag") / F.count(F.lit(1))).alias("share"),
        F.count_if(F.col("obs_value").isin(-999.0, 999.0)).alias("sentinel"))


def station_temperature_change(spark: SparkSession, data_dir: str,
                               start_year: int = 1907, end_year: int = 2017) -> DataFrame:
    """Per station, mean daily high (degrees C) in the end year minus the start year."""
    t = readings(spark, data_dir, ["TMAX"], [str(start_year), str(end_year)])
    per = t.groupBy("station_id").agg(
        F.avg(F.when(F.col("year") == start_year, F.col("value") / 10.0)).alias("start_mean"),
        F.avg(F.when(F.col("year") == end_year, F.col("value") / 10.0)).alias("end_mean"))
    return (per.where(F.col("start_mean").isNotNull() & F.col("end_mean").isNotNull())
            .withColumn("change", F.col("end_mean") - F.col("start_mean")))


def late_arrival_report(spark: SparkSession, data_dir: str, late_days: float = 7.0) -> DataFrame:
    """How many days after the start of its day each row arrived, per yearly file."""
    obs = load_table(spark, data_dir, "observations")
    midnight = parse_yyyymmdd(F.col("day")).cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", midnight, F.col("loaded_at")) / F.lit(86400e6)
    d = obs.select("source_file", delay.alias("delay_days"))
    return d.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("delay_days").alias("max_delay_days"),
        F.count_if(F.col("delay_days") > late_days).alias("late_rows"),
        (F.count_if(F.col("delay_days") > late_days) / F.count(F.lit(1))).alias("late_share"))


def approx_high_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of daily highs per station (rank error 1 / accuracy)."""
    t = readings(spark, data_dir, ["TMAX"])
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return t.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "station_id", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def station_variability_map(spark: SparkSession, data_dir: str,
                            low: float = 2.0, high: float = 10.0) -> DataFrame:
    """Per listed station with two or more highs: population deviation of the
    high in degrees C, its coordinates, and a blue-to-red colour."""
    from tessera.functions import colour_channels
    t = readings(spark, data_dir, ["TMAX"])
    per = t.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"),
                                      F.stddev_pop(F.col("value") / 10.0).alias("sd_pop"))
    st = station_table(spark, data_dir).select("station_id", "latitude", "longitude")
    joined = per.where(F.col("n") >= 2).join(st, "station_id")
    red, green, blue = colour_channels(F.col("sd_pop"), low, high)
    return joined.select("station_id", "latitude", "longitude", "n", "sd_pop",
                         red.alias("red"), green.alias("green"), blue.alias("blue"))


# Colours of a mean daily high in tenths of a degree C: blue, green, red.
HIGH_COLOURS = ((-177.8, (0, 0, 255)), (100.0, (0, 255, 0)), (377.8, (255, 0, 0)))


def station_high_map(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Mean daily high of each listed station in one year, with coordinates
    and a colour for a map."""
    t = readings(spark, data_dir, ["TMAX"], day_prefixes=[f"{year:04}"])
    per = t.groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_high"))
    st = station_table(spark, data_dir).select("station_id", "latitude", "longitude")
    colours = colour_between(F.col("mean_high"), HIGH_COLOURS)
    return st.join(per, "station_id").select(
        "station_id", "latitude", "longitude", "readings", "mean_high",
        *[c.alias(name) for c, name in zip(colours, ("red", "green", "blue"))])


def heat_waves(spark: SparkSession, data_dir: str, hot: float = 250.0, least_days: int = 3) -> DataFrame:
    """Unbroken runs of at least ``least_days`` calendar days with highs of
    ``hot`` tenths of a degree C or more, per station.

    In a run, the day number less the row number is constant. The window holds
    one row per hot day of a station, which the calendar bounds.
    """
    days = readings(spark, data_dir, ["TMAX"]).where(F.col("value") >= hot)
    number = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    runs = days.withColumn("run", F.unix_date("day") - number).groupBy("station_id", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"), F.max("value").alias("peak"))
    return runs.where(F.col("days") >= least_days).drop("run")


def station_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly normals per station: for each calendar month, the number of
    years with readings and the mean daily high, low and precipitation (values
    in tenths), over all years pooled."""
    r = readings(spark, data_dir, ["TMAX", "TMIN", "PRCP"])
    kind = F.col("obs_type")
    return r.groupBy("station_id", F.month("day").alias("month")).agg(
        F.count_distinct("year").alias("years"),
        F.avg(F.when(kind == "TMAX", F.col("value"))).alias("mean_high"),
        F.avg(F.when(kind == "TMIN", F.col("value"))).alias("mean_low"),
        F.avg(F.when(kind == "PRCP", F.col("value"))).alias("mean_prcp"))


# ---------------------------------------------------------------- whole jobs


def station_year_report(spark: SparkSession, data_dir: str, year: int = 2017,
                        out: str | None = None) -> DataFrame:
    """The station questions for one year, answered from parsed inputs.

    The state is the one with most listed stations (ties: smaller code).
    Stations and countries are parsed by their layouts (bad station lines
    quarantined), the year's current readings are written once, and every
    answer is computed from that table.
    """
    out = out or output_path(spark, "station_year_report")
    stations, rejected = parse_station_lines(load_table(spark, data_dir, "stations"))
    write_table(rejected, f"{out}/station_quarantine")
    stations = write_table(stations, f"{out}/stations")
    countries, bad_countries = parse_country_lines(load_table(spark, data_dir, "countries"))
    write_table(bad_countries, f"{out}/country_quarantine")
    write_table(countries, f"{out}/countries")
    reads = write_table(readings(spark, data_dir, None, [str(year)]), f"{out}/readings")
    per_state = stations.where(F.col("state").isNotNull()).groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    state = per_state.orderBy(F.col("n").desc(), F.col("state").asc()).limit(1).select("state")
    in_state = stations.join(state, "state", "left_semi")
    reporting = reads.select("station_id").distinct()
    tmax = reads.where(F.col("obs_type") == "TMAX").select("station_id", "day", "value")
    before = tmax.select("station_id", F.date_add("day", 1).alias("day"), F.col("value").alias("_prev"))
    jumps = tmax.join(before, ["station_id", "day"]).select((F.col("value") - F.col("_prev")).alias("rise"))
    pairs = daily_elements(reads, ["PRCP", "TMAX"]).where(F.col("prcp").isNotNull() & F.col("tmax").isNotNull())
    corr = pairs.agg(*pearson_columns(F.col("prcp"), F.col("tmax"), "s")).select("s_corr")
    report = question_rows([
        ("stations_in_state", in_state.agg(F.count(F.lit(1)))),
        ("state_stations_reporting", in_state.join(reporting, "station_id", "left_semi").agg(F.count(F.lit(1)))),
        ("silent_stations", stations.join(reporting, "station_id", "left_anti").agg(F.count(F.lit(1)))),
        ("peak_tmax_c", reads.where(F.col("obs_type") == "TMAX").agg(F.max("value") / 10.0)),
        ("peak_prcp_mm", reads.where(F.col("obs_type") == "PRCP").agg(F.max("value") / 10.0)),
        ("largest_jump", jumps.agg(F.max("rise"))),
        ("rain_heat_corr", corr),
    ])
    return write_table(report, f"{out}/report")


def climate_history_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The climate questions over all yearly files in one report.

    All files are read as one table and reduced to the current readings,
    which are written once (partitioned by year); ranges, deviations,
    latitude bands, the common stations and both warming figures are then
    computed from that table.
    """
    out = out or output_path(spark, "climate_history_report")
    reads = ingest_observations(spark, data_dir, f"{out}/readings")
    stations = station_table(spark, data_dir)
    pairs = day_pairs(reads.where(F.col("obs_type").isin("TMAX", "TMIN")))
    spreads = reads.groupBy("station_id", "year").agg(
        F.max(F.when(F.col("obs_type") == "TMAX", F.col("value"))).alias("hi"),
        F.min(F.when(F.col("obs_type") == "TMIN", F.col("value"))).alias("lo"))
    tmax = reads.where(F.col("obs_type") == "TMAX").select("station_id", "value")
    tmin = reads.where(F.col("obs_type") == "TMIN").select("value")
    banded = tmax.join(stations.select("station_id", latitude_band(F.col("latitude")).alias("band")), "station_id")
    common = present_in_all(reads, "station_id", "year")
    panel = pairs.join(common.select("station_id"), "station_id", "left_semi")

    def warming(d: DataFrame) -> DataFrame:
        yearly = d.groupBy(F.year("day").alias("year")).agg(
            F.avg((F.col("tmax") + F.col("tmin")) / 20.0).alias("m"))
        return yearly.agg((F.max_by("m", "year") - F.min_by("m", "year")))

    def band_sd(name: str) -> DataFrame:
        return banded.where(F.col("band") == name).agg(F.stddev_pop("value"))

    report = question_rows([
        ("largest_daily_range", pairs.agg(F.max(F.col("tmax") - F.col("tmin")))),
        ("largest_yearly_spread", spreads.agg(F.max(F.col("hi") - F.col("lo")))),
        ("sd_tmax_sample", tmax.agg(F.stddev_samp("value"))),
        ("sd_tmin_pop", tmin.agg(F.stddev_pop("value"))),
        ("common_stations", common.agg(F.count(F.lit(1)))),
        ("sd_south", band_sd("south")),
        ("sd_middle", band_sd("middle")),
        ("sd_north", band_sd("north")),
        ("warming_all_c", warming(pairs)),
        ("warming_panel_c", warming(panel)),
    ])
    return write_table(report, f"{out}/report")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables (registered as views under their
# names) that state what some of the jobs above return.

CURRENT_READINGS_CTE = """
WITH delivered AS (
    SELECT station_id, day, obs_type, obs_value, q_flag,
           row_number() OVER (PARTITION BY station_id, day, obs_type
                              ORDER BY loaded_at DESC, obs_value DESC, q_flag DESC NULLS LAST) AS pick
    FROM observations
), readings AS (
    SELECT station_id, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS day, obs_type, obs_value AS value
    FROM delivered
    WHERE pick = 1 AND q_flag IS NULL AND try_strptime(day, '%Y%m%d') IS NOT NULL
), pairs AS (
    SELECT station_id, day,
           max(CASE WHEN obs_type = 'TMAX' THEN value END) AS tmax,
           max(CASE WHEN obs_type = 'TMIN' THEN value END) AS tmin,
           max(CASE WHEN obs_type = 'PRCP' THEN value END) AS prcp
    FROM readings GROUP BY station_id, day
), listed AS (
    SELECT line FROM stations
    WHERE length(line) >= 30
      AND regexp_full_match(trim(substr(line, 13, 8)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
      AND regexp_full_match(trim(substr(line, 22, 9)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    QUALIFY row_number() OVER (PARTITION BY trim(substr(line, 1, 11))
                               ORDER BY length(line) DESC, line DESC) = 1
), station_list AS (
    SELECT nullif(trim(substr(line, 1, 11)), '') AS station_id,
           CAST(trim(substr(line, 13, 8)) AS DOUBLE) AS latitude,
           CAST(trim(substr(line, 22, 9)) AS DOUBLE) AS longitude,
           nullif(trim(substr(line, 39, 2)), '') AS state,
           nullif(trim(substr(line, 42, 30)), '') AS name
    FROM listed
), country_list AS (
    SELECT code, arg_min(name, (-length(name), name)) AS name FROM (
        SELECT substr(line, 1, instr(line, ' ') - 1) AS code,
               regexp_replace(substr(line, instr(line, ' ') + 1), '^\\s+|\\s+$', '', 'g') AS name
        FROM countries WHERE instr(line, ' ') > 0 AND trim(line) <> '')
    GROUP BY code
)
"""

STATION_WEATHER_SUMMARY_SQL = CURRENT_READINGS_CTE + """
SELECT station_id,
       arg_max(day, (tmax, -epoch(day))) FILTER (WHERE tmax IS NOT NULL) AS hottest_day,
       arg_max(day, (prcp, -epoch(day))) FILTER (WHERE prcp IS NOT NULL) AS wettest_day,
       count(*) FILTER (WHERE prcp > 0) / nullif(count(prcp), 0) AS wet_share,
       avg(tmax) FILTER (WHERE prcp > 0) AS mean_high_wet,
       avg(tmax) FILTER (WHERE prcp = 0) AS mean_high_dry
FROM pairs WHERE tmax IS NOT NULL OR prcp IS NOT NULL GROUP BY station_id
"""

MONTHLY_HIGH_STATS_SQL = CURRENT_READINGS_CTE + """
SELECT station_id, year(day) AS year, month(day) AS month, count(*) AS n, avg(value) AS mean_high,
       quantile_disc(value, 0.5 ORDER BY value DESC) AS upper_median
FROM readings WHERE obs_type = 'TMAX' GROUP BY ALL
"""

LARGEST_DAILY_RANGE_SQL = CURRENT_READINGS_CTE + """
SELECT p.station_id, p.day, tmax, tmin, tmax - tmin AS range, s.name AS station_name
FROM pairs p LEFT JOIN station_list s USING (station_id)
WHERE tmax - tmin = (SELECT max(tmax - tmin) FROM pairs)
"""

YEARLY_TEMPERATURE_RANGE_SQL = CURRENT_READINGS_CTE + """
SELECT *, CAST(rank() OVER (ORDER BY spread DESC) AS INTEGER) AS rank FROM (
    SELECT station_id, year(day) AS year,
           max(value) FILTER (WHERE obs_type = 'TMAX') AS max_high,
           min(value) FILTER (WHERE obs_type = 'TMIN') AS min_low,
           max(value) FILTER (WHERE obs_type = 'TMAX') - min(value) FILTER (WHERE obs_type = 'TMIN') AS spread
    FROM readings GROUP BY ALL)
WHERE max_high IS NOT NULL AND min_low IS NOT NULL
"""

TEMPERATURE_DEVIATION_SQL = CURRENT_READINGS_CTE + """
SELECT year(day) AS year, obs_type, count(*) AS n, avg(value) AS mean,
       stddev_samp(value) AS sd_sample, stddev_pop(value) AS sd_pop
FROM readings WHERE obs_type IN ('TMAX', 'TMIN') GROUP BY ALL
"""

COMMON_STATIONS_SQL = CURRENT_READINGS_CTE + """
SELECT station_id, CAST(count(DISTINCT year(day)) AS INTEGER) AS years FROM readings GROUP BY station_id
HAVING count(DISTINCT year(day)) = (SELECT count(DISTINCT year(day)) FROM readings)
"""

LATITUDE_BAND_VARIABILITY_SQL = CURRENT_READINGS_CTE + """
SELECT band, count(*) AS n, stddev_samp(value) AS sd_sample, stddev_pop(value) AS sd_pop FROM (
    SELECT value, CASE WHEN latitude < 35 THEN 'south' WHEN latitude <= 42 THEN 'middle'
                       ELSE 'north' END AS band
    FROM readings JOIN station_list USING (station_id) WHERE obs_type = 'TMAX')
GROUP BY band
"""

YEARLY_TEMPERATURE_TREND_SQL = CURRENT_READINGS_CTE + """
SELECT year(day) AS year, count(*) AS station_days, avg((tmax + tmin) / 20.0) AS mean_celsius
FROM pairs WHERE tmax IS NOT NULL AND tmin IS NOT NULL GROUP BY ALL
"""

BALANCED_PANEL_TREND_SQL = CURRENT_READINGS_CTE + """
, panel AS (
    SELECT station_id FROM readings GROUP BY station_id
    HAVING count(DISTINCT year(day)) = (SELECT count(DISTINCT year(day)) FROM readings))
SELECT year(day) AS year, count(DISTINCT station_id) AS stations, count(*) AS station_days,
       avg((tmax + tmin) / 20.0) AS mean_celsius
FROM pairs WHERE tmax IS NOT NULL AND tmin IS NOT NULL AND station_id IN (SELECT station_id FROM panel)
GROUP BY ALL
"""

DAILY_RANGE_HISTOGRAM_SQL = CURRENT_READINGS_CTE + """
, ranges AS (SELECT (tmax - tmin) / 10.0 AS r FROM pairs WHERE tmax IS NOT NULL AND tmin IS NOT NULL),
binned AS (SELECT CASE WHEN r = 40 THEN 19 ELSE CAST(floor(r / 2) AS INTEGER) END AS bin
           FROM ranges WHERE r >= 0 AND r <= 40)
SELECT CAST(b.i AS INTEGER) AS bin, 2.0 * b.i AS lo, 2.0 * (b.i + 1) AS hi,
       count(binned.bin) AS count
FROM range(20) b(i) LEFT JOIN binned ON binned.bin = b.i GROUP BY b.i
"""

LARGEST_DAILY_JUMP_SQL = CURRENT_READINGS_CTE + """
SELECT station_id, arg_max(day, (rise, -epoch(day))) AS day, max(rise) AS rise FROM (
    SELECT a.station_id, a.day, a.value - b.value AS rise
    FROM readings a JOIN readings b
      ON a.station_id = b.station_id AND b.day = a.day - INTERVAL 1 DAY
     AND a.obs_type = 'TMAX' AND b.obs_type = 'TMAX')
GROUP BY station_id
"""

FLAGGED_READING_SHARE_SQL = """
SELECT obs_type, source_file, count(*) AS rows, count(q_flag) AS flagged,
       count(q_flag) / count(*) AS share,
       count(*) FILTER (WHERE obs_value IN (-999, 999)) AS sentinel
FROM observations GROUP BY ALL
"""

STATION_TEMPERATURE_CHANGE_SQL = CURRENT_READINGS_CTE + """
SELECT station_id, start_mean, end_mean, end_mean - start_mean AS change FROM (
    SELECT station_id, avg(value / 10.0) FILTER (WHERE year(day) = 1907) AS start_mean,
           avg(value / 10.0) FILTER (WHERE year(day) = 2017) AS end_mean
    FROM readings WHERE obs_type = 'TMAX' GROUP BY station_id)
WHERE start_mean IS NOT NULL AND end_mean IS NOT NULL
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT source_file, count(*) AS rows, max(delay) AS max_delay_days,
       count(*) FILTER (WHERE delay > 7) AS late_rows, count(*) FILTER (WHERE delay > 7) / count(*) AS late_share
FROM (SELECT source_file,
             epoch_us(loaded_at - CAST(try_strptime(day, '%Y%m%d') AS TIMESTAMP)) / 86400e6 AS delay
      FROM observations)
GROUP BY source_file
"""

PEAK_TEMPERATURE_SQL = CURRENT_READINGS_CTE + """
SELECT r.station_id, r.day, r.value / 10.0 AS celsius, s.name AS station_name, c.name AS country_name
FROM readings r LEFT JOIN station_list s USING (station_id)
LEFT JOIN country_list c ON c.code = substr(r.station_id, 1, 2)
WHERE r.obs_type = 'TMAX' AND r.value = (SELECT max(value) FROM readings WHERE obs_type = 'TMAX')
"""

PEAK_PRECIPITATION_SQL = CURRENT_READINGS_CTE + """
SELECT r.station_id, r.day, r.value / 10.0 AS millimetres, s.name AS station_name, c.name AS country_name
FROM readings r LEFT JOIN station_list s USING (station_id)
LEFT JOIN country_list c ON c.code = substr(r.station_id, 1, 2)
WHERE r.obs_type = 'PRCP' AND r.value = (SELECT max(value) FROM readings WHERE obs_type = 'PRCP')
"""

STATE_STATION_COUNTS_SQL = CURRENT_READINGS_CTE + """
SELECT state, count(DISTINCT station_id) AS station_count FROM station_list WHERE state IS NOT NULL GROUP BY state
"""

SILENT_STATIONS_SQL = CURRENT_READINGS_CTE + """
SELECT station_id, substr(station_id, 1, 2) AS country, state, name FROM station_list
WHERE station_id NOT IN (SELECT station_id FROM observations)
"""

STATION_NAME_SEARCH_SQL = CURRENT_READINGS_CTE + """
SELECT s.station_id, s.name, count(r.station_id) AS readings,
       count(*) FILTER (WHERE r.obs_type = 'TMAX') AS tmax_days,
       count(*) FILTER (WHERE r.obs_type = 'PRCP') AS prcp_days
FROM station_list s LEFT JOIN readings r USING (station_id)
WHERE contains(s.name, 'MAR') GROUP BY s.station_id, s.name
"""

COUNTRY_STATION_CENTROIDS_SQL = CURRENT_READINGS_CTE + """
SELECT substr(station_id, 1, 2) AS country, c.name AS country_name, count(*) AS stations,
       avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM station_list LEFT JOIN country_list c ON c.code = substr(station_id, 1, 2)
GROUP BY ALL
"""

INGEST_COUNTRIES_SQL = CURRENT_READINGS_CTE + """
SELECT code, name FROM country_list
"""

INGEST_STATIONS_SQL = CURRENT_READINGS_CTE + """
SELECT nullif(trim(substr(line, 1, 11)), '') AS station_id, substr(trim(substr(line, 1, 11)), 1, 2) AS country,
       CAST(trim(substr(line, 13, 8)) AS DOUBLE) AS latitude,
       CAST(trim(substr(line, 22, 9)) AS DOUBLE) AS longitude,
       CASE WHEN TRY_CAST(trim(substr(line, 32, 6)) AS DOUBLE) <> -999.9
            THEN TRY_CAST(trim(substr(line, 32, 6)) AS DOUBLE) END AS elevation,
       nullif(trim(substr(line, 39, 2)), '') AS state, nullif(trim(substr(line, 42, 30)), '') AS name,
       nullif(trim(substr(line, 73, 3)), '') AS gsn_flag, nullif(trim(substr(line, 77, 3)), '') AS network_flag,
       nullif(trim(substr(line, 81, 5)), '') AS wmo_id
FROM listed
"""

INGEST_OBSERVATIONS_SQL = """
SELECT station_id, CAST(strptime(day, '%Y%m%d') AS DATE) AS day, year(strptime(day, '%Y%m%d')) AS year,
       obs_type, obs_value AS value, m_flag, s_flag, obs_time, loaded_at
FROM observations
QUALIFY row_number() OVER (PARTITION BY station_id, day, obs_type
                           ORDER BY loaded_at DESC, obs_value DESC, q_flag DESC NULLS LAST) = 1
    AND q_flag IS NULL AND try_strptime(day, '%Y%m%d') IS NOT NULL
"""

STATE_REPORTING_STATIONS_SQL = CURRENT_READINGS_CTE + """
, st AS (SELECT station_id, state FROM station_list WHERE state IS NOT NULL),
seen AS (SELECT DISTINCT station_id, year(day) AS year FROM readings JOIN st USING (station_id)),
years AS (SELECT DISTINCT year FROM seen),
per_state AS (SELECT state, count(*) AS listed FROM st GROUP BY state),
rep AS (SELECT state, year, count(*) AS reporting FROM seen JOIN st USING (station_id) GROUP BY ALL)
SELECT l.state, CAST(y.year AS INTEGER) AS year, l.listed, coalesce(r.reporting, 0) AS reporting,
       coalesce(r.reporting, 0) / l.listed AS share
FROM per_state l CROSS JOIN years y LEFT JOIN rep r ON r.state = l.state AND r.year = y.year
"""

STATION_COVERAGE_SQL = CURRENT_READINGS_CTE + """
, per AS (SELECT station_id, count(*) AS n FROM readings GROUP BY station_id)
SELECT substr(station_id, 1, 2) AS country, count(*) AS stations, count(n) AS with_readings,
       count(n) / count(*) AS share, coalesce(sum(n), 0) / count(*) AS readings_per_station
FROM station_list LEFT JOIN per USING (station_id) GROUP BY 1
"""

STATION_VARIABILITY_MAP_SQL = CURRENT_READINGS_CTE + """
, per AS (SELECT station_id, count(*) AS n, stddev_pop(value / 10.0) AS sd_pop
          FROM readings WHERE obs_type = 'TMAX' GROUP BY station_id HAVING count(*) >= 2),
t AS (SELECT *, least(greatest((sd_pop - 2) / 8.0, 0.0), 1.0) AS t FROM per)
SELECT station_id, latitude, longitude, n, sd_pop, CAST(floor(255 * t + 0.5) AS INTEGER) AS red,
       0 AS green, CAST(floor(255 * (1 - t) + 0.5) AS INTEGER) AS blue
FROM t JOIN station_list USING (station_id)
"""

INDEXED_STATION_SERIES_SQL = CURRENT_READINGS_CTE + """
, top AS (SELECT station_id FROM readings WHERE obs_type = 'TMAX' GROUP BY station_id
          ORDER BY count(*) DESC, station_id LIMIT 5)
SELECT station_id, day,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS seq,
       CAST(dayofyear(day) AS INTEGER) AS day_of_year, value / 10.0 AS celsius
FROM readings WHERE obs_type = 'TMAX' AND station_id IN (SELECT station_id FROM top)
"""

DECADE_RANGE_HISTOGRAMS_SQL = CURRENT_READINGS_CTE + """
, rows AS (SELECT CAST(10 * floor(year(day) / 10) AS INTEGER) AS decade,
                  CASE WHEN latitude < 35 THEN 'south' WHEN latitude <= 42 THEN 'middle' ELSE 'north' END AS band,
                  (tmax - tmin) / 10.0 AS r
           FROM pairs JOIN station_list USING (station_id) WHERE tmax IS NOT NULL AND tmin IS NOT NULL),
binned AS (SELECT decade, band, CASE WHEN r = 40 THEN 19 ELSE CAST(floor(r / 2) AS INTEGER) END AS bin
           FROM rows WHERE r >= 0 AND r <= 40),
grid AS (SELECT DISTINCT decade, band, CAST(k.i AS INTEGER) AS bin FROM rows, range(20) k(i))
SELECT g.decade, g.band, g.bin, count(b.bin) AS count
FROM grid g LEFT JOIN binned b USING (decade, band, bin) GROUP BY ALL
"""

RAIN_HEAT_CORRELATION_SQL = CURRENT_READINGS_CTE + """
, both_ AS (SELECT * FROM pairs WHERE prcp IS NOT NULL AND tmax IS NOT NULL)
SELECT scope, n, covariance,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN covariance / (sx * sy) END AS correlation
FROM (SELECT 'all' AS scope, count(*) AS n, covar_pop(prcp, tmax) AS covariance,
             stddev_pop(prcp) AS sx, stddev_pop(tmax) AS sy FROM both_
      UNION ALL
      SELECT station_id, count(*), covar_pop(prcp, tmax), stddev_pop(prcp), stddev_pop(tmax)
      FROM both_ GROUP BY station_id)
"""

STATION_MONTHLY_CLIMATOLOGY_SQL = CURRENT_READINGS_CTE + """
SELECT station_id, month(day) AS month, count(DISTINCT year(day)) AS years,
       avg(value) FILTER (WHERE obs_type = 'TMAX') AS mean_high,
       avg(value) FILTER (WHERE obs_type = 'TMIN') AS mean_low,
       avg(value) FILTER (WHERE obs_type = 'PRCP') AS mean_prcp
FROM readings WHERE obs_type IN ('TMAX', 'TMIN', 'PRCP') GROUP BY 1, 2
"""

ORACLE_SQL = {
    "station_monthly_climatology": STATION_MONTHLY_CLIMATOLOGY_SQL,
    "ingest_countries": INGEST_COUNTRIES_SQL,
    "ingest_stations": INGEST_STATIONS_SQL,
    "ingest_observations": INGEST_OBSERVATIONS_SQL,
    "state_reporting_stations": STATE_REPORTING_STATIONS_SQL,
    "station_coverage": STATION_COVERAGE_SQL,
    "station_variability_map": STATION_VARIABILITY_MAP_SQL,
    "indexed_station_series": INDEXED_STATION_SERIES_SQL,
    "decade_range_histograms": DECADE_RANGE_HISTOGRAMS_SQL,
    "rain_heat_correlation": RAIN_HEAT_CORRELATION_SQL,
    "station_weather_summary": STATION_WEATHER_SUMMARY_SQL,
    "monthly_high_stats": MONTHLY_HIGH_STATS_SQL,
    "largest_daily_range": LARGEST_DAILY_RANGE_SQL,
    "yearly_temperature_range": YEARLY_TEMPERATURE_RANGE_SQL,
    "temperature_deviation": TEMPERATURE_DEVIATION_SQL,
    "common_stations": COMMON_STATIONS_SQL,
    "latitude_band_variability": LATITUDE_BAND_VARIABILITY_SQL,
    "yearly_temperature_trend": YEARLY_TEMPERATURE_TREND_SQL,
    "balanced_panel_trend": BALANCED_PANEL_TREND_SQL,
    "daily_range_histogram": DAILY_RANGE_HISTOGRAM_SQL,
    "largest_daily_jump": LARGEST_DAILY_JUMP_SQL,
    "flagged_reading_share": FLAGGED_READING_SHARE_SQL,
    "station_temperature_change": STATION_TEMPERATURE_CHANGE_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "peak_temperature": PEAK_TEMPERATURE_SQL,
    "peak_precipitation": PEAK_PRECIPITATION_SQL,
    "state_station_counts": STATE_STATION_COUNTS_SQL,
    "silent_stations": SILENT_STATIONS_SQL,
    "station_name_search": STATION_NAME_SEARCH_SQL,
    "country_station_centroids": COUNTRY_STATION_CENTROIDS_SQL,
}
