"""County election jobs: typing the vote file, vote shares, and votes set
against unemployment.

``county_votes`` has one row per county with vote counts, shares of the
total, a text margin with thousands separators ("1,320"), a text percentage
("22.00%"), the state and county names, and the county code as integer text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import colour_between, strip_chars, trim_space
from tessera.operators.core import contains_join, pearson_columns, question_rows
from tessera.operators.nearest import nearest
from tessera.plans.unemployment import ANNUAL, RATE, LABOUR_FORCE, areas, series_values
from tessera.plans.places import postcode_places
from tessera.session import load_table, output_path, write_table


def typed_votes(spark: SparkSession, data_dir: str, keep_key: bool = False) -> DataFrame:
    """One row per county with the text margin and percentage parsed."""
    v = load_table(spark, data_dir, "county_votes").dropDuplicates(["combined_fips"])
    fips = F.col("combined_fips")
    return v.select(*(["combined_fips"] if keep_key else []),
        F.when(F.trim(fips).rlike("^[0-9]+$"), F.trim(fips).try_cast("long")).alias("fips"),
        "state_abbr", "county_name", "votes_dem", "votes_gop", "total_votes", "per_dem", "per_gop",
        strip_chars(F.col("diff"), ",").try_cast("double").alias("margin"),
        strip_chars(F.col("per_point_diff"), "%").try_cast("double").alias("point_diff"),
        (F.col("per_dem") - F.col("per_gop")).alias("dem_margin"))


def ingest_votes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The typed vote table, written."""
    out = out or output_path(spark, "votes")
    return write_table(typed_votes(spark, data_dir), f"{out}/table")


def vote_majority_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of counties won by a majority of each party, and in vote bands."""
    v = load_table(spark, data_dir, "county_votes").dropDuplicates(["combined_fips"])
    n = F.count(F.lit(1))
    gop = F.col("per_gop")
    return v.agg(n.alias("counties"),
                 F.try_divide(F.count_if(gop > 0.5), n).alias("gop_majority"),
                 F.try_divide(F.count_if(F.col("per_dem") > 0.5), n).alias("dem_majority"),
                 F.try_divide(F.count_if(gop < 0.4), n).alias("gop_below_40"),
                 F.try_divide(F.count_if((gop >= 0.4) & (gop <= 0.6)), n).alias("gop_40_to_60"),
                 F.try_divide(F.count_if(gop > 0.6), n).alias("gop_above_60"))


def county_annual_measure(spark: SparkSession, data_dir: str, measure: int, year: int) -> DataFrame:
    """Annual county values of one measure, keyed by the integer county code.

    County series ids read "LAUCN" + 5-digit county code + "00000000" + the
    two-digit measure.
    """
    suffix = f"0000000{measure:03d}"
    v = series_values(spark, data_dir).where(
        F.col("series_id").rlike(f"^LAUCN[0-9]{{5}}{suffix}$") & (F.col("year") == year)
        & (F.col("period") == ANNUAL))
    return v.select(F.substring("series_id", 6, 5).cast("long").alias("fips"), "value")


def vote_margin_points(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """One chart point per county: margin against the unemployment rate,
    with votes cast as a share of the labour force and as the point size."""
    votes = typed_votes(spark, data_dir)
    rate = county_annual_measure(spark, data_dir, RATE, year).where(F.col("value").isNotNull())
    force = county_annual_measure(spark, data_dir, LABOUR_FORCE, year).withColumnRenamed("value", "labour_force")
    joined = votes.join(rate, "fips").join(force, "fips", "left")
    return joined.select(
        "fips", (F.col("per_gop") - F.col("per_dem")).alias("margin"), F.col("value").alias("rate"),
        F.try_divide(F.col("total_votes"), F.when(F.col("labour_force") != 0, F.col("labour_force"))).alias("turnout_share"),
        F.col("total_votes").alias("size"))


def matched_counties(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Vote rows matched to county areas by name within their state.

    A county area matches a vote row when its text contains the county name
    (case-sensitive) and its state equals the vote row's state. Returns the
    vote rows with exactly one match (with that area's code) and a one-row
    count of the others.
    """
    votes = typed_votes(spark, data_dir, keep_key=True).withColumnRenamed("combined_fips", "_row")
    after_comma = F.when(F.instr("area_text", ",") > 0, F.trim(F.substring_index("area_text", ",", -1)))
    counties = (areas(spark, data_dir).where(F.col("area_type_code") == "F")
                .select("area_code", "area_text", after_comma.alias("_state")))
    pairs = contains_join(counties, votes.withColumnRenamed("state_abbr", "_state"),
                          "area_text", "county_name", block_on=["_state"])
    per_row = pairs.groupBy("_row").agg(F.count(F.lit(1)).alias("_matches"),
                                       F.first("area_code").alias("area_code"))
    tagged = votes.join(per_row, "_row", "left")
    single = tagged.where(F.col("_matches") == 1)
    unmatched = tagged.agg(F.count_if(F.coalesce(F.col("_matches"), F.lit(0)) != 1).alias("unmatched"))
    return single, unmatched


def vote_unemployment_correlation(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Correlation of county vote shares with the annual unemployment rate,
    counties matched by name within their state."""
    single, unmatched = matched_counties(spark, data_dir)
    rates = (series_values(spark, data_dir)
             .where((F.col("seasonal") == "U") & (F.col("measure_code") == RATE)
                    & (F.col("period") == ANNUAL) & (F.col("year") == year))
             .select("area_code", F.col("value").alias("rate")))
    rated = single.join(rates, "area_code", "left")
    has = F.col("rate").isNotNull()
    stats = rated.agg(
        F.count(F.lit(1)).alias("matched"), F.count_if(has).alias("n"),
        *pearson_columns(F.col("per_dem"), F.col("rate"), "d"),
        *pearson_columns(F.col("per_gop"), F.col("rate"), "g"))
    return _one_row(stats, unmatched)


def _one_row(stats: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side through a scalar subquery."""
    return stats.select("matched", unmatched.scalar().alias("unmatched"), "n",
                        F.col("d_corr").alias("dem_rate_corr"), F.col("g_corr").alias("gop_rate_corr"))


SHARE_COLOURS = ((0.4, (255, 0, 0)), (0.6, (0, 0, 255)))


def election_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points of the counties' vote shares, placed by the counties'
    postcodes and coloured from red to blue by the Democratic share. Counties
    that share state and name share coordinates."""
    votes = load_table(spark, data_dir, "county_votes").dropDuplicates(["combined_fips"]).select(
        "combined_fips", "state_abbr", "county_name", "per_dem", "per_gop")
    places = postcode_places(spark, data_dir).withColumn("county", F.concat("county", F.lit(" County")))
    colours = colour_between(F.col("per_dem"), SHARE_COLOURS)
    return votes.join(places, (F.trim("state_abbr") == F.col("state")) & (F.trim("county_name") == F.col("county"))).select(
        *votes.columns, "latitude", "longitude", *[c.alias(n) for c, n in zip(colours, ("red", "green", "blue"))])


def election_report(spark: SparkSession, data_dir: str, year: int = 2016, out: str | None = None) -> DataFrame:
    """The election questions in one report table: majority and band shares,
    name-matched counties, and correlations of votes and turnout with the
    unemployment rate. The vote file is typed and written first."""
    out = out or output_path(spark, "election_report")
    ingest_votes(spark, data_dir, f"{out}/votes")
    shares = vote_majority_shares(spark, data_dir)
    corr = vote_unemployment_correlation(spark, data_dir, year)
    points = vote_margin_points(spark, data_dir, year)
    turnout = points.agg(*pearson_columns(F.col("turnout_share"), F.col("rate"), "t")).select("t_corr")
    report = question_rows([
        ("gop_majority_share", shares.select("gop_majority")),
        ("dem_majority_share", shares.select("dem_majority")),
        ("gop_below_40", shares.select("gop_below_40")),
        ("gop_40_to_60", shares.select("gop_40_to_60")),
        ("gop_above_60", shares.select("gop_above_60")),
        ("matched_counties", corr.select("matched")),
        ("dem_rate_corr", corr.select("dem_rate_corr")),
        ("gop_rate_corr", corr.select("gop_rate_corr")),
        ("turnout_rate_corr", turnout),
    ])
    return write_table(report, f"{out}/report")


def turnout_correlations(spark: SparkSession, data_dir: str, year: int = 2016, period: str = "M11") -> DataFrame:
    """Correlation of turnout (votes as a share of the month's labour force)
    with the unemployment rate and with both vote shares, each county weighing
    one. Always three rows; counties that lack a part are left out of all."""
    v = load_table(spark, data_dir, "la_values").where((F.col("year") == year) & (F.col("period") == period))
    sid = trim_space(F.col("series_id"))
    measure = F.regexp_extract(sid, "^LAUCN[0-9]{5}0{8}(03|06)$", 1)
    work = v.where(measure != "").groupBy(F.substring(sid, 6, 5).alias("county")).agg(
        F.max(F.when(measure == "03", F.col("value"))).alias("unemployment_rate"),
        F.max(F.when(measure == "06", F.col("value"))).alias("labour_force"))
    code = F.col("combined_fips")
    votes = load_table(spark, data_dir, "county_votes").dropDuplicates(["combined_fips"]).select(
        F.when(F.length(code) < 5, F.lpad(code, 5, "0")).otherwise(code).alias("county"), "total_votes", "per_dem", "per_gop")
    counties = votes.join(work, "county").where(F.col("unemployment_rate").isNotNull() & (F.col("labour_force") > 0))
    turnout = F.col("total_votes") / F.col("labour_force")
    measures = ("unemployment_rate", "per_dem", "per_gop")
    stats = counties.agg(*[c for m in measures for c in pearson_columns(turnout, F.col(m), m)])
    return stats.select(F.inline(F.array(*[F.struct(
        F.lit(m).alias("measure"), F.col(f"{m}_n").alias("counties"), F.col(f"{m}_corr").alias("correlation"))
        for m in measures])))


def neighbour_votes(spark: SparkSession, data_dir: str, neighbours: int = 5) -> DataFrame:
    """Each county's Democratic share beside the mean share of its nearest
    counties, to find islands and borders on the election map. Counties without
    coordinates play no part."""
    places = election_map_points(spark, data_dir).select(
        "combined_fips", "state_abbr", "county_name", "per_dem", "latitude", "longitude")
    places = write_table(places, output_path(spark, "county-places"))
    links = nearest(places, "combined_fips", neighbours, output_path(spark, "county-neighbours"))
    shares = places.select(F.col("combined_fips").alias("other"), F.col("per_dem").alias("other_dem"))
    around = links.join(shares, "other").groupBy("combined_fips").agg(
        F.count(F.lit(1)).cast("int").alias("neighbours"), F.avg("other_dem").alias("neighbour_dem"),
        (F.max("metres") / 1000).alias("farthest_km"))
    return places.join(around, "combined_fips", "left").select(
        "combined_fips", "state_abbr", "county_name", "per_dem", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        "neighbour_dem", "farthest_km")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables that state what some jobs return.

VOTE_MAJORITY_SHARES_SQL = """
SELECT count(*) AS counties,
       count(*) FILTER (WHERE per_gop > 0.5) / count(*) AS gop_majority,
       count(*) FILTER (WHERE per_dem > 0.5) / count(*) AS dem_majority,
       count(*) FILTER (WHERE per_gop < 0.4) / count(*) AS gop_below_40,
       count(*) FILTER (WHERE per_gop >= 0.4 AND per_gop <= 0.6) / count(*) AS gop_40_to_60,
       count(*) FILTER (WHERE per_gop > 0.6) / count(*) AS gop_above_60
FROM (SELECT DISTINCT ON (combined_fips) * FROM county_votes)
"""

VOTE_MARGIN_POINTS_SQL = """
WITH v AS (SELECT DISTINCT ON (trim(series_id), year, period) trim(series_id) AS sid, year, period, value
           FROM la_values),
rate AS (SELECT CAST(substr(sid, 6, 5) AS BIGINT) AS fips, value FROM v
         WHERE regexp_full_match(sid, 'LAUCN[0-9]{5}0000000003') AND year = 2016 AND period = 'M13'),
force AS (SELECT CAST(substr(sid, 6, 5) AS BIGINT) AS fips, value FROM v
          WHERE regexp_full_match(sid, 'LAUCN[0-9]{5}0000000006') AND year = 2016 AND period = 'M13'),
votes AS (SELECT DISTINCT ON (combined_fips) TRY_CAST(trim(combined_fips) AS BIGINT) AS fips, *
          FROM county_votes)
SELECT votes.fips, per_gop - per_dem AS margin, rate.value AS rate,
       total_votes / nullif(force.value, 0) AS turnout_share, total_votes AS size
FROM votes JOIN rate USING (fips) LEFT JOIN force USING (fips) WHERE rate.value IS NOT NULL
"""

INGEST_VOTES_SQL = """
SELECT CASE WHEN regexp_full_match(trim(combined_fips), '[0-9]+') THEN CAST(trim(combined_fips) AS BIGINT) END
           AS fips,
       state_abbr, county_name, votes_dem, votes_gop, total_votes, per_dem, per_gop,
       TRY_CAST(replace(diff, ',', '') AS DOUBLE) AS margin,
       TRY_CAST(replace(per_point_diff, '%', '') AS DOUBLE) AS point_diff, per_dem - per_gop AS dem_margin
FROM (SELECT DISTINCT ON (combined_fips) * FROM county_votes)
"""

VOTE_UNEMPLOYMENT_CORRELATION_SQL = """
WITH areas AS (SELECT DISTINCT ON (area_code) area_code, area_text,
                      CASE WHEN instr(area_text, ',') > 0 THEN trim(string_split(area_text, ',')[-1]) END AS st
               FROM la_areas WHERE area_type_code = 'F'),
votes AS (SELECT DISTINCT ON (combined_fips) * FROM county_votes),
pairs AS (SELECT v.combined_fips, a.area_code FROM votes v JOIN areas a
          ON a.st = v.state_abbr AND contains(a.area_text, v.county_name)),
single AS (SELECT combined_fips, min(area_code) AS area_code FROM pairs GROUP BY 1 HAVING count(*) = 1),
rates AS (SELECT DISTINCT ON (trim(series_id), year, period) substr(trim(series_id), 4, 15) AS area_code,
                 value AS rate
          FROM la_values WHERE substr(trim(series_id), 3, 1) = 'U' AND right(trim(series_id), 2) = '03'
            AND year = 2016 AND period = 'M13'),
rated AS (SELECT v.per_dem, v.per_gop, r.rate FROM single s JOIN votes v USING (combined_fips)
          LEFT JOIN rates r USING (area_code))
SELECT count(*) AS matched, (SELECT count(*) FROM votes) - count(*) AS unmatched, count(rate) AS n,
       CASE WHEN count(rate) >= 2 AND stddev_pop(per_dem) FILTER (WHERE rate IS NOT NULL) > 0
                 AND stddev_pop(rate) > 0
            THEN covar_pop(per_dem, rate) / (stddev_pop(per_dem) FILTER (WHERE rate IS NOT NULL) * stddev_pop(rate))
       END AS dem_rate_corr,
       CASE WHEN count(rate) >= 2 AND stddev_pop(per_gop) FILTER (WHERE rate IS NOT NULL) > 0
                 AND stddev_pop(rate) > 0
            THEN covar_pop(per_gop, rate) / (stddev_pop(per_gop) FILTER (WHERE rate IS NOT NULL) * stddev_pop(rate))
       END AS gop_rate_corr
FROM rated
"""

ELECTION_MAP_POINTS_SQL = """
WITH places AS (SELECT trim(state) AS state, trim(county) || ' County' AS county, avg(latitude) AS latitude,
                       avg(longitude) AS longitude
                FROM (SELECT DISTINCT ON (code) * FROM lookups WHERE kind = 'postcode')
                WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT combined_fips, state_abbr, county_name, per_dem, per_gop, latitude, longitude, 255 * (1 - t) AS red, 0.0 AS green,
       255 * t AS blue
FROM (SELECT DISTINCT ON (combined_fips) *, least(greatest((per_dem - 0.4) / 0.2, 0), 1) AS t FROM county_votes)
JOIN places ON trim(state_abbr) = places.state AND trim(county_name) = places.county
"""

TURNOUT_CORRELATIONS_SQL = """
WITH v AS (SELECT DISTINCT trim(series_id) AS id, value FROM la_values
           WHERE year = 2016 AND period = 'M11' AND value IS NOT NULL),
c AS (
  SELECT n.total_votes / f.value AS turnout, r.value AS unemployment_rate, n.per_dem, n.per_gop
  FROM (SELECT DISTINCT combined_fips, total_votes, per_dem, per_gop FROM county_votes) n
  JOIN v r ON r.id = 'LAUCN' || lpad(n.combined_fips, 5, '0') || '0000000003'
  JOIN v f ON f.id = 'LAUCN' || lpad(n.combined_fips, 5, '0') || '0000000006' AND f.value > 0)
SELECT 'unemployment_rate' AS measure, count(*) AS counties, corr(turnout, unemployment_rate) AS correlation FROM c
UNION ALL SELECT 'per_dem', count(*), corr(turnout, per_dem) FROM c
UNION ALL SELECT 'per_gop', count(*), corr(turnout, per_gop) FROM c
"""

NEIGHBOUR_VOTES_SQL = """
WITH place AS (
  SELECT trim(state) AS state, trim(county) || ' County' AS county, avg(latitude) AS lat, avg(longitude) AS lon
  FROM (SELECT DISTINCT code, state, county, latitude, longitude FROM lookups WHERE kind = 'postcode')
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
c AS (
  SELECT DISTINCT combined_fips AS id, state_abbr, county_name, per_dem, radians(lat) AS lat, radians(lon) AS lon
  FROM county_votes JOIN place ON state = trim(state_abbr) AND county = trim(county_name)),
pair AS (
  SELECT a.id, b.id AS other, b.per_dem AS dem, round(2 * 6371000 * asin(least(1, sqrt(
    sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)))) AS metres
  FROM c a JOIN c b ON a.id <> b.id),
near AS (SELECT * FROM pair QUALIFY row_number() OVER (PARTITION BY id ORDER BY metres, other) <= 5)
SELECT c.id AS combined_fips, state_abbr, county_name, c.per_dem, CAST(count(other) AS INT) AS neighbours,
       avg(dem) AS neighbour_dem, max(metres) / 1000 AS farthest_km
FROM c LEFT JOIN near USING (id) GROUP BY ALL
"""

ORACLE_SQL = {
    "turnout_correlations": TURNOUT_CORRELATIONS_SQL,
    "neighbour_votes": NEIGHBOUR_VOTES_SQL,
    "election_map_points": ELECTION_MAP_POINTS_SQL,
    "ingest_votes": INGEST_VOTES_SQL,
    "vote_unemployment_correlation": VOTE_UNEMPLOYMENT_CORRELATION_SQL,
    "vote_majority_shares": VOTE_MAJORITY_SHARES_SQL,
    "vote_margin_points": VOTE_MARGIN_POINTS_SQL,
}
