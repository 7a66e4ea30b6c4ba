"""Local unemployment jobs over coded series.

``la_values`` holds one value per series and period; a series id (padded
with blanks) encodes the seasonal flag (3rd character), the 15-character area
code (characters 4 to 18) and the measure (last two characters: 03 rate in %,
04 unemployed, 05 employed, 06 labour force). Periods M01..M12 are months and
M13 is the annual average. ``la_areas`` names the areas and gives their type
(F county, G city, B metropolitan, D micropolitan); ``la_series`` lists the
series.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tessera.functions import colour_between, trailing_state, trim_space
from tessera.operators.core import histogram, question_rows, recovery, rows_at_max
from tessera.plans.places import postcode_places
from tessera.session import load_table, output_path, write_table
from tessera.sources.sql import sql_over_tables

RATE, UNEMPLOYED, EMPLOYED, LABOUR_FORCE = 3, 4, 5, 6
ANNUAL = "M13"
MONTHLY = "^M(0[1-9]|1[0-2])$"
RATE_BINS = 50
BEFORE_RECESSION = datetime.date(2007, 11, 1)
RATE_COLOURS = ((4.0, (255, 0, 0)), (8.0, (255, 255, 0)), (12.0, (0, 255, 0)), (16.0, (0, 0, 255)))

# Declared schemas of the three inputs.
VALUES_SCHEMA = StructType([
    StructField("series_id", StringType()), StructField("year", IntegerType()),
    StructField("period", StringType()), StructField("value", DoubleType()),
    StructField("footnote_code", StringType())])
AREAS_SCHEMA = StructType([
    StructField("area_type_code", StringType()), StructField("area_code", StringType()),
    StructField("area_text", StringType()), StructField("display_level", IntegerType()),
    StructField("selectable", StringType()), StructField("sort_sequence", StringType())])
SERIES_SCHEMA = StructType([
    StructField("series_id", StringType()), StructField("area_type_code", StringType()),
    StructField("area_code", StringType()), StructField("measure_code", IntegerType()),
    StructField("seasonal", StringType()), StructField("srd_code", StringType()),
    StructField("series_title", StringType()), StructField("footnote_codes", StringType()),
    StructField("begin_year", IntegerType()), StructField("begin_period", StringType()),
    StructField("end_year", IntegerType())])


def _typed(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    df = load_table(spark, data_dir, name)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values with trimmed ids decoded into seasonal flag, area and measure.

    Rows repeated on (series, year, period) are copies and are kept once.
    """
    v = _typed(spark, data_dir, "la_values", VALUES_SCHEMA).withColumn("series_id", trim_space(F.col("series_id")))
    v = v.dropDuplicates(["series_id", "year", "period"])
    sid = F.col("series_id")
    return v.select(
        "series_id", F.substring(sid, 3, 1).alias("seasonal"), F.substring(sid, 4, 15).alias("area_code"),
        F.substring(sid, -2, 2).try_cast("int").alias("measure_code"), "year", "period", "value",
        "footnote_code")


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas, one row per code, with the state taken from the area text."""
    a = _typed(spark, data_dir, "la_areas", AREAS_SCHEMA).dropDuplicates(["area_code"])
    return a.withColumn("state", trailing_state(F.col("area_text")))


def county_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not seasonally adjusted rate values of county areas."""
    v = series_values(spark, data_dir).where((F.col("seasonal") == "U") & (F.col("measure_code") == RATE))
    counties = areas(spark, data_dir).where(F.col("area_type_code") == "F").select("area_code", "area_text", "state")
    return v.join(counties, "area_code")


def ingest_unemployment(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed values with decoded ids, month, annual flag, area type, text and
    state, written partitioned by year. Ids missing from the series list are
    written to a side table."""
    out = out or output_path(spark, "unemployment")
    v = series_values(spark, data_dir)
    a = areas(spark, data_dir).select("area_code", "area_type_code", "area_text", "state")
    period = F.col("period")
    month = F.when(period.rlike("^M(0[1-9]|1[0-2])$"), F.substring(period, 2, 2).cast("int"))
    table = v.join(a, "area_code", "left").select(
        "series_id", "seasonal", "area_code", "measure_code", "year", "period", month.alias("month"),
        (period == ANNUAL).alias("annual"), "value", "footnote_code", "area_type_code", "area_text", "state")
    listed = _typed(spark, data_dir, "la_series", SERIES_SCHEMA).select(F.trim("series_id").alias("series_id"))
    missing = v.select("series_id").distinct().join(listed, "series_id", "left_anti")
    write_table(missing, f"{out}/unlisted_series")
    return write_table(table, f"{out}/table", partition_by=["year"]).select(*table.columns)


def unemployment_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of values per measure."""
    v = series_values(spark, data_dir)
    return v.groupBy("measure_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd_sample"), F.min("value").alias("min"), F.max("value").alias("max"))


def peak_unemployed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest monthly count of unemployed persons, all ties kept."""
    v = series_values(spark, data_dir).where(
        (F.col("measure_code") == UNEMPLOYED) & F.col("period").rlike("^M(0[1-9]|1[0-2])$")
        & F.col("series_id").endswith("04") & F.col("value").isNotNull())
    return rows_at_max(v.select("series_id", "year", "period", "value"), "value").select(
        "series_id", "year", "period", "value")


def large_city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """City areas (type G) per state; a missing state is its own row."""
    a = areas(spark, data_dir).where(F.col("area_type_code") == "G")
    return a.groupBy("state").agg(F.count_distinct("area_code").alias("cities"))


def monthly_county_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean of county unemployment rates for each year and period."""
    c = county_rates(spark, data_dir)
    return c.groupBy("year", "period").agg(F.count("value").alias("counties"),
                                           F.avg("value").alias("mean_rate"))


def _county_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per county and year: annual unemployed, labour force and rate."""
    v = series_values(spark, data_dir).where((F.col("seasonal") == "U") & (F.col("period") == ANNUAL)
                                             & F.col("measure_code").isin(RATE, UNEMPLOYED, LABOUR_FORCE))
    counties = areas(spark, data_dir).where(F.col("area_type_code") == "F").select("area_code", "state")
    per = v.groupBy("area_code", "year").agg(
        *[F.max(F.when(F.col("measure_code") == m, F.col("value"))).alias(n)
          for m, n in ((UNEMPLOYED, "unemployed"), (LABOUR_FORCE, "labour_force"), (RATE, "rate"))])
    return per.join(counties, "area_code")


def weighted_unemployment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year, 100 * total unemployed / total labour force over
    counties, beside the simple mean of the county rates."""
    c = _county_annual(spark, data_dir).where(
        F.col("unemployed").isNotNull() & F.col("labour_force").isNotNull() & F.col("rate").isNotNull())
    return c.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("counties"),
        F.try_divide(F.lit(100.0) * F.sum("unemployed"),
                     F.when(F.sum("labour_force") != 0, F.sum("labour_force"))).alias("weighted_rate"),
        F.avg("rate").alias("mean_rate"))


def qualified_rate_peak(spark: SparkSession, data_dir: str, minimum: float = 10000.0) -> DataFrame:
    """Per state, the highest monthly rate among areas whose labour force ever
    reached ``minimum`` (same seasonal flag), all ties kept.

    Qualifying (area, seasonal) keys are found once and applied with a semi
    join, so a series is never multiplied by its qualifying months.
    """
    v = series_values(spark, data_dir).where(F.col("period").rlike("^M(0[1-9]|1[0-2])$"))
    qualified = (v.where((F.col("measure_code") == LABOUR_FORCE) & (F.col("value") >= minimum))
                 .select("area_code", "seasonal").distinct())
    rates = (v.where(F.col("measure_code") == RATE).join(qualified, ["area_code", "seasonal"], "left_semi")
             .join(areas(spark, data_dir).select("area_code", "state"), "area_code", "left")
             .where(F.col("value").isNotNull()))
    top = rates.groupBy(F.col("state").alias("_state")).agg(F.max("value").alias("_top"))
    hits = rates.join(top, F.col("state").eqNullSafe(F.col("_state")) & (F.col("value") == F.col("_top")))
    return hits.select("state", "series_id", "year", "period", F.col("value").alias("rate"))


def series_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct series and areas per state and measure, from the series list."""
    s = _typed(spark, data_dir, "la_series", SERIES_SCHEMA).select(
        F.trim("series_id").alias("series_id"), "area_code", "measure_code")
    a = areas(spark, data_dir).select("area_code", "state")
    return s.join(a, "area_code", "left").groupBy("state", "measure_code").agg(
        F.count_distinct("series_id").alias("series"), F.count_distinct("area_code").alias("areas"))


def recession_rate_histograms(spark: SparkSession, data_dir: str, year: int = 2009) -> DataFrame:
    """Monthly area rate histograms for one year on bins 0, 1, ..., 50, one per
    area type and month, empty bins kept."""
    v = series_values(spark, data_dir).where(
        (F.col("seasonal") == "U") & (F.col("measure_code") == RATE) & (F.col("year") == year)
        & F.col("period").rlike("^M(0[1-9]|1[0-2])$") & F.col("value").isNotNull())
    a = areas(spark, data_dir).select("area_code", "area_type_code")
    rows = v.join(a, "area_code").select("area_type_code", F.substring("period", 2, 2).cast("int").alias("month"), "value")
    counts = histogram(rows, "value", 0.0, 1.0, RATE_BINS, facets=["area_type_code", "month"])
    # Every type present gets all twelve months, including empty ones.
    types = rows.select("area_type_code").distinct()
    full = types.select("area_type_code", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    full = full.select("area_type_code", "month", F.explode(F.sequence(F.lit(0), F.lit(RATE_BINS - 1))).alias("bin"))
    out = full.join(counts.select("area_type_code", "month", "bin", "count"), ["area_type_code", "month", "bin"], "left")
    return out.select("area_type_code", F.col("month").cast("int"), F.col("bin").cast("int"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def county_rate_change(spark: SparkSession, data_dir: str, start: int = 2009, end: int = 2017) -> DataFrame:
    """Per county, the annual rate in ``end`` minus the rate in ``start``."""
    c = county_rates(spark, data_dir).where((F.col("period") == ANNUAL) & F.col("year").isin(start, end))
    per = c.groupBy("area_code").agg(
        F.max("area_text").alias("area_text"),
        F.max(F.when(F.col("year") == start, F.col("value"))).alias("start_rate"),
        F.max(F.when(F.col("year") == end, F.col("value"))).alias("end_rate"))
    per = per.where(F.col("start_rate").isNotNull() & F.col("end_rate").isNotNull())
    return per.select("area_code", "area_text", "start_rate", "end_rate",
                      (F.col("end_rate") - F.col("start_rate")).alias("change"))


def state_rate_map(spark: SparkSession, data_dir: str, low: float = 3.0, high: float = 12.0) -> DataFrame:
    """Map colours per state and year: the mean annual county rate, coloured
    on a blue-to-red ramp from ``low`` to ``high`` percent."""
    from tessera.functions import colour_channels
    c = county_rates(spark, data_dir).where((F.col("period") == ANNUAL) & F.col("value").isNotNull()
                                            & F.col("state").isNotNull())
    per = c.groupBy("state", "year").agg(F.count(F.lit(1)).alias("counties"), F.avg("value").alias("mean_rate"))
    red, green, blue = colour_channels(F.col("mean_rate"), low, high)
    return per.select("state", "year", "counties", "mean_rate", red.alias("red"), green.alias("green"),
                      blue.alias("blue"))


def recession_recovery(spark: SparkSession, data_dir: str, before: datetime.date = BEFORE_RECESSION) -> DataFrame:
    """For every area, how high its monthly rate rose after the month
    ``before`` the recession, and how many months it took from that peak until
    the rate was back at or below its old level."""
    rates = series_values(spark, data_dir).where(
        F.col("series_id").startswith("LAU") & F.col("series_id").endswith("03") & F.col("period").rlike(MONTHLY)
        & F.col("value").isNotNull())
    month = F.make_date("year", F.substring("period", 2, 2).cast("int"), F.lit(1))
    found = recovery(rates.select("area_code", month.alias("month"), "value"), ["area_code"], "month", "value", before)
    return found.select(
        "area_code", F.col("base").alias("base_rate"), F.col("peak").alias("peak_rate"),
        F.col("peak_at").alias("peak_month"), F.col("recovered_at").alias("recovered_month"),
        F.months_between("recovered_at", "peak_at").cast("int").alias("months_to_recover"))


def seasonally_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly unemployment rate of every area without its seasonal swing, by
    classical additive adjustment, beside the published adjusted rate.

    The trend is a centred average over a year, with half weight for the two
    ends; the swing of a calendar month is its mean distance from the trend. An
    area in which some calendar month never has a trend is not adjusted. The
    windows hold the months of one area and share one shuffle.
    """
    v = _typed(spark, data_dir, "la_values", VALUES_SCHEMA).withColumn("series_id", trim_space(F.col("series_id")))
    sid = F.col("series_id")
    monthly = v.where(sid.rlike("^LA[US].*03$") & F.col("period").rlike(MONTHLY) & F.col("value").isNotNull())
    month = F.substring("period", 2, 2).cast("int")
    # Repeated rows are copies, so the maximum is the value itself.
    rates = monthly.groupBy(F.substring(sid, 4, 15).alias("area_code"), "year", month.alias("number")).agg(
        F.max(F.when(sid.startswith("LAU"), F.col("value"))).alias("rate"),
        F.max(F.when(sid.startswith("LAS"), F.col("value"))).alias("published")).where(F.col("rate").isNotNull())

    area = Window.partitionBy("area_code")
    in_order = area.orderBy(F.col("year") * 12 + F.col("number"))
    year, inner = in_order.rangeBetween(-6, 6), in_order.rangeBetween(-5, 5)
    trend = F.when(F.count("rate").over(year) == 13, (F.sum("rate").over(year) + F.sum("rate").over(inner)) / 24)
    swings = F.array(*[F.avg(F.when(F.col("number") == m, F.col("rate") - F.col("trend"))).over(area)
                       for m in range(1, 13)])
    level = F.aggregate("swings", F.lit(0.0), lambda a, x: a + x) / 12
    return rates.withColumn("trend", trend).withColumn("swings", swings).select(
        "area_code", F.make_date("year", "number", F.lit(1)).alias("month"), "rate", "trend",
        (F.col("rate") - (F.get("swings", F.col("number") - 1) - level)).alias("adjusted"), "published")


def county_rate_map(spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2000, 2005, 2010, 2015)) -> DataFrame:
    """Map points of the annual county rates in some years, placed by the
    counties' postcodes and coloured from red (low) to blue (high)."""
    rates = series_values(spark, data_dir).where(
        F.col("series_id").startswith("LAUCN") & F.col("series_id").endswith("03") & (F.col("period") == ANNUAL)
        & F.col("year").isin(*years) & F.col("value").isNotNull())
    named = rates.join(areas(spark, data_dir).select("area_code", "area_text"), "area_code")
    places = postcode_places(spark, data_dir).select(
        F.concat("county", F.lit(" County, "), "state").alias("area_text"), "latitude", "longitude")
    colours = colour_between(F.col("value"), RATE_COLOURS)
    return named.join(places, "area_text").select(
        "area_code", "year", "area_text", F.col("value").alias("rate"), "latitude", "longitude",
        *[c.alias(n) for c, n in zip(colours, ("red", "green", "blue"))])


# Both Spark and DuckDB take this statement.
PEAK_RATES_SQL = """
SELECT a.area_type_code, v.year, COUNT(*) AS months, MAX(v.value) AS peak_rate
FROM la_values v JOIN la_areas a ON a.area_code = SUBSTR(v.series_id, 4, 15)
WHERE v.series_id LIKE 'LAU%' AND SUBSTR(v.series_id, 19, 2) = '03' AND v.period <> 'M13'
GROUP BY a.area_type_code, v.year
"""


def query_unemployment(spark: SparkSession, data_dir: str, statement: str = PEAK_RATES_SQL) -> DataFrame:
    """The result of a user's SELECT statement over the tables ``la_values``,
    ``la_areas`` and ``la_series``; by default, the peak rate per area type and
    year."""
    return sql_over_tables(spark, statement, **{
        name: load_table(spark, data_dir, name) for name in ("la_values", "la_areas", "la_series")})


def annual_rate_table(spark: SparkSession, data_dir: str, years: range = range(2005, 2018)) -> DataFrame:
    """Wide table of annual rates: one row per area, one column per year."""
    v = series_values(spark, data_dir).where(
        (F.col("seasonal") == "U") & (F.col("measure_code") == RATE) & (F.col("period") == ANNUAL))
    return v.groupBy("area_code").pivot("year", list(years)).agg(F.max("value"))


def unemployment_report(spark: SparkSession, data_dir: str, year: int = 2017,
                        out: str | None = None) -> DataFrame:
    """The unemployment questions for the state with most county areas.

    Inputs are read with declared schemas and the decoded values table is
    written once; every answer is computed from that table.
    """
    out = out or output_path(spark, "unemployment_report")
    table = ingest_unemployment(spark, data_dir, f"{out}/values")
    a = areas(spark, data_dir)
    state = (a.where((F.col("area_type_code") == "F") & F.col("state").isNotNull())
             .groupBy("state").agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.col("n").desc(), F.col("state").asc()).limit(1).select("state"))
    monthly = F.col("period").rlike("^M(0[1-9]|1[0-2])$")
    county = table.where((F.col("seasonal") == "U") & (F.col("area_type_code") == "F")
                         & (F.col("year") == year)).join(state, "state", "left_semi")
    rates = county.where(F.col("measure_code") == RATE)
    weighted = weighted_unemployment_rate(spark, data_dir).where(F.col("year") == year).join(state, "state", "left_semi")
    cities = large_city_count(spark, data_dir).join(state, "state", "left_semi")
    qualified = qualified_rate_peak(spark, data_dir).join(state, "state", "left_semi")
    series = (_typed(spark, data_dir, "la_series", SERIES_SCHEMA)
              .select(F.trim("series_id").alias("series_id"), "area_code")
              .join(a.select("area_code", "state"), "area_code").join(state, "state", "left_semi"))
    report = question_rows([
        ("value_rows", table.agg(F.count(F.lit(1)))),
        ("peak_unemployed", peak_unemployed(spark, data_dir).agg(F.max("value"))),
        ("cities_in_state", cities.agg(F.coalesce(F.sum("cities"), F.lit(0)))),
        ("mean_monthly_rate", rates.where(monthly).agg(F.avg("value"))),
        ("mean_county_rate", rates.where(F.col("period") == ANNUAL).agg(F.avg("value"))),
        ("weighted_rate", weighted.agg(F.first("weighted_rate"))),
        ("qualified_peak", qualified.agg(F.max("rate"))),
        ("series_in_state", series.agg(F.count_distinct("series_id"))),
    ])
    return write_table(report, f"{out}/report")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables that state what some jobs return.

VALUES_CTE = """
WITH v AS (
    SELECT DISTINCT ON (trim(series_id), year, period)
           trim(series_id) AS series_id, year, period, value
    FROM la_values
), sv AS (
    SELECT *, substr(series_id, 3, 1) AS seasonal, substr(series_id, 4, 15) AS area_code,
           TRY_CAST(right(series_id, 2) AS INTEGER) AS measure_code
    FROM v
), a AS (
    SELECT DISTINCT ON (area_code) area_code, area_type_code, area_text,
           CASE WHEN instr(area_text, ',') > 0
                THEN substr(trim(string_split(area_text, ',')[-1]), 1, 2) END AS state
    FROM la_areas
)
"""

UNEMPLOYMENT_DESCRIBE_SQL = VALUES_CTE + """
SELECT measure_code, count(*) AS rows, count(value) AS n, avg(value) AS mean,
       stddev_samp(value) AS sd_sample, min(value) AS min, max(value) AS max
FROM sv GROUP BY measure_code
"""

PEAK_UNEMPLOYED_SQL = VALUES_CTE + """
SELECT series_id, year, period, value FROM sv
WHERE measure_code = 4 AND regexp_full_match(period, 'M(0[1-9]|1[0-2])')
  AND value = (SELECT max(value) FROM sv WHERE measure_code = 4
               AND regexp_full_match(period, 'M(0[1-9]|1[0-2])'))
"""

LARGE_CITY_COUNT_SQL = VALUES_CTE + """
SELECT state, count(DISTINCT area_code) AS cities FROM a WHERE area_type_code = 'G' GROUP BY state
"""

MONTHLY_COUNTY_RATE_SQL = VALUES_CTE + """
SELECT year, period, count(value) AS counties, avg(value) AS mean_rate
FROM sv JOIN a USING (area_code)
WHERE seasonal = 'U' AND measure_code = 3 AND area_type_code = 'F' GROUP BY year, period
"""

WEIGHTED_UNEMPLOYMENT_RATE_SQL = VALUES_CTE + """
, c AS (
    SELECT area_code, year,
           max(value) FILTER (WHERE measure_code = 4) AS unemployed,
           max(value) FILTER (WHERE measure_code = 6) AS labour_force,
           max(value) FILTER (WHERE measure_code = 3) AS rate
    FROM sv WHERE seasonal = 'U' AND period = 'M13' GROUP BY area_code, year)
SELECT state, year, count(*) AS counties,
       100.0 * sum(unemployed) / nullif(sum(labour_force), 0) AS weighted_rate, avg(rate) AS mean_rate
FROM c JOIN a USING (area_code)
WHERE area_type_code = 'F' AND unemployed IS NOT NULL AND labour_force IS NOT NULL AND rate IS NOT NULL
GROUP BY state, year
"""

QUALIFIED_RATE_PEAK_SQL = VALUES_CTE + """
, m AS (SELECT * FROM sv WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])')),
q AS (SELECT DISTINCT area_code, seasonal FROM m WHERE measure_code = 6 AND value >= 10000),
r AS (SELECT m.*, a.state FROM m SEMI JOIN q USING (area_code, seasonal)
      LEFT JOIN a USING (area_code) WHERE measure_code = 3 AND value IS NOT NULL)
SELECT state, series_id, year, period, value AS rate FROM r
WHERE value = (SELECT max(value) FROM r r2 WHERE r2.state IS NOT DISTINCT FROM r.state)
"""

SERIES_PER_STATE_SQL = VALUES_CTE + """
SELECT a.state, s.measure_code, count(DISTINCT trim(s.series_id)) AS series,
       count(DISTINCT s.area_code) AS areas
FROM la_series s LEFT JOIN a USING (area_code) GROUP BY a.state, s.measure_code
"""

COUNTY_RATE_CHANGE_SQL = VALUES_CTE + """
SELECT area_code, area_text, start_rate, end_rate, end_rate - start_rate AS change FROM (
    SELECT area_code, max(area_text) AS area_text,
           max(value) FILTER (WHERE year = 2009) AS start_rate,
           max(value) FILTER (WHERE year = 2017) AS end_rate
    FROM sv JOIN a USING (area_code)
    WHERE seasonal = 'U' AND measure_code = 3 AND period = 'M13' AND area_type_code = 'F'
    GROUP BY area_code)
WHERE start_rate IS NOT NULL AND end_rate IS NOT NULL
"""

RECESSION_RATE_HISTOGRAMS_SQL = VALUES_CTE + """
, r AS (SELECT a.area_type_code, CAST(substr(period, 2, 2) AS INTEGER) AS month, value
        FROM sv JOIN a USING (area_code)
        WHERE seasonal = 'U' AND measure_code = 3 AND year = 2009 AND value IS NOT NULL
          AND regexp_full_match(period, 'M(0[1-9]|1[0-2])')),
b AS (SELECT area_type_code, month, CASE WHEN value = 50 THEN 49 ELSE CAST(floor(value) AS INTEGER) END AS bin
      FROM r WHERE value >= 0 AND value <= 50),
grid AS (SELECT t.area_type_code, CAST(m.i AS INTEGER) AS month, CAST(k.i AS INTEGER) AS bin
         FROM (SELECT DISTINCT area_type_code FROM r) t, range(1, 13) m(i), range(50) k(i))
SELECT g.area_type_code, g.month, g.bin, count(b.bin) AS count
FROM grid g LEFT JOIN b USING (area_type_code, month, bin) GROUP BY ALL
"""

RECESSION_RECOVERY_SQL = VALUES_CTE + """
, m AS (SELECT area_code, make_date(year, CAST(substr(period, 2, 2) AS INTEGER), 1) AS month, value FROM sv
        WHERE series_id LIKE 'LAU%03' AND regexp_full_match(period, 'M(0[1-9]|1[0-2])') AND value IS NOT NULL),
b AS (SELECT area_code, value AS base FROM m WHERE month = DATE '2007-11-01'),
p AS (SELECT area_code, max(value) AS peak, arg_min(month, struct_pack(v := -value, m := month)) AS peak_month
      FROM m WHERE month > DATE '2007-11-01' GROUP BY area_code),
r AS (SELECT m.area_code, min(month) AS recovered FROM m JOIN b USING (area_code) JOIN p USING (area_code)
      WHERE month > peak_month AND value <= base GROUP BY m.area_code)
SELECT area_code, base AS base_rate, peak AS peak_rate, peak_month, recovered AS recovered_month,
       CAST(datediff('month', peak_month, recovered) AS INTEGER) AS months_to_recover
FROM b JOIN p USING (area_code) LEFT JOIN r USING (area_code)
"""

COUNTY_RATE_MAP_SQL = VALUES_CTE + """
, places AS (SELECT trim(county) || ' County, ' || trim(state) AS area_text, avg(latitude) AS latitude,
                    avg(longitude) AS longitude
             FROM (SELECT DISTINCT ON (code) * FROM lookups WHERE kind = 'postcode')
             WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1)
SELECT area_code, year, area_text, value AS rate, latitude, longitude,
       CASE WHEN value <= 8 THEN 255.0 WHEN value < 12 THEN 255 * (12 - value) / 4 ELSE 0.0 END AS red,
       CASE WHEN value <= 4 THEN 0.0 WHEN value < 8 THEN 255 * (value - 4) / 4 WHEN value <= 12 THEN 255.0
            WHEN value < 16 THEN 255 * (16 - value) / 4 ELSE 0.0 END AS green,
       CASE WHEN value <= 12 THEN 0.0 WHEN value < 16 THEN 255 * (value - 12) / 4 ELSE 255.0 END AS blue
FROM sv JOIN a USING (area_code) JOIN places USING (area_text)
WHERE series_id LIKE 'LAUCN%03' AND period = 'M13' AND year IN (2000, 2005, 2010, 2015) AND value IS NOT NULL
"""

INGEST_UNEMPLOYMENT_SQL = VALUES_CTE + """
SELECT series_id, seasonal, area_code, measure_code, year, period,
       CASE WHEN regexp_full_match(period, 'M(0[1-9]|1[0-2])') THEN CAST(substr(period, 2, 2) AS INTEGER) END
           AS month,
       period = 'M13' AS annual, v.value, v.footnote_code, a.area_type_code, a.area_text, a.state
FROM (SELECT DISTINCT ON (trim(series_id), year, period) trim(series_id) AS series_id, year, period, value,
             footnote_code, substr(trim(series_id), 3, 1) AS seasonal, substr(trim(series_id), 4, 15) AS area_code,
             TRY_CAST(right(trim(series_id), 2) AS INTEGER) AS measure_code
      FROM la_values) v
LEFT JOIN a USING (area_code)
"""

STATE_RATE_MAP_SQL = VALUES_CTE + """
SELECT state, year, counties, mean_rate, CAST(floor(255 * t + 0.5) AS INTEGER) AS red, 0 AS green,
       CAST(floor(255 * (1 - t) + 0.5) AS INTEGER) AS blue
FROM (SELECT state, year, count(*) AS counties, avg(value) AS mean_rate,
             least(greatest((avg(value) - 3.0) / 9.0, 0.0), 1.0) AS t
      FROM sv JOIN a USING (area_code)
      WHERE seasonal = 'U' AND measure_code = 3 AND period = 'M13' AND area_type_code = 'F'
        AND value IS NOT NULL AND state IS NOT NULL
      GROUP BY state, year)
"""

SEASONALLY_ADJUSTED_RATES_SQL = """
WITH v AS (
  SELECT DISTINCT trim(series_id) AS id, year, CAST(substr(period, 2) AS INT) AS m, value FROM la_values
  WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])') AND value IS NOT NULL AND trim(series_id) LIKE '%03'),
r AS (SELECT substr(id, 4, 15) AS area_code, make_date(year, m, 1) AS month, m, value AS rate FROM v WHERE id LIKE 'LAU%'),
s AS (SELECT substr(id, 4, 15) AS area_code, make_date(year, m, 1) AS month, value AS published FROM v WHERE id LIKE 'LAS%'),
t AS (
  SELECT a.area_code, a.month, a.m, a.rate, CASE WHEN count(*) = 13 THEN
    sum(b.rate * CASE WHEN abs(date_diff('month', a.month, b.month)) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
  FROM r a JOIN r b ON b.area_code = a.area_code
    AND b.month BETWEEN a.month - INTERVAL 6 MONTH AND a.month + INTERVAL 6 MONTH
  GROUP BY a.area_code, a.month, a.m, a.rate),
swing AS (SELECT area_code, m, avg(rate - trend) AS swing FROM t WHERE trend IS NOT NULL GROUP BY area_code, m),
level AS (SELECT area_code, avg(swing) AS level FROM swing GROUP BY area_code HAVING count(*) = 12)
SELECT t.area_code, t.month, t.rate, t.trend, t.rate - (swing.swing - level.level) AS adjusted, s.published
FROM t LEFT JOIN level USING (area_code) LEFT JOIN swing ON swing.area_code = t.area_code AND swing.m = t.m
LEFT JOIN s ON s.area_code = t.area_code AND s.month = t.month
"""

ORACLE_SQL = {
    "seasonally_adjusted_rates": SEASONALLY_ADJUSTED_RATES_SQL,
    "recession_recovery": RECESSION_RECOVERY_SQL,
    "county_rate_map": COUNTY_RATE_MAP_SQL,
    "query_unemployment": PEAK_RATES_SQL,
    "state_rate_map": STATE_RATE_MAP_SQL,
    "ingest_unemployment": INGEST_UNEMPLOYMENT_SQL,
    "unemployment_describe": UNEMPLOYMENT_DESCRIBE_SQL,
    "peak_unemployed": PEAK_UNEMPLOYED_SQL,
    "large_city_count": LARGE_CITY_COUNT_SQL,
    "monthly_county_rate": MONTHLY_COUNTY_RATE_SQL,
    "weighted_unemployment_rate": WEIGHTED_UNEMPLOYMENT_RATE_SQL,
    "qualified_rate_peak": QUALIFIED_RATE_PEAK_SQL,
    "series_per_state": SERIES_PER_STATE_SQL,
    "county_rate_change": COUNTY_RATE_CHANGE_SQL,
    "recession_rate_histograms": RECESSION_RATE_HISTOGRAMS_SQL,
}
