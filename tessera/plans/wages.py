"""Quarterly employment and wage jobs, and county indicators that combine
wages with votes and unemployment.

``wages`` has one row per area, ownership, industry, aggregation level, size
and quarter. Codes stay text with their leading zeros. A row with disclosure
code "N" is suppressed: its measures read 0 but are unknown. Wage totals
exceed 32 bits and are kept as 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.core import first_k, section_rows
from tessera.operators.held_out import predict_from_other_groups
from tessera.operators.models import cluster_agreement, kmeans_fixed_point
from tessera.plans.elections import county_annual_measure, typed_votes
from tessera.plans.unemployment import RATE
from tessera.session import load_table, output_path, write_table

MEASURES = ("month3_emplvl", "total_qtrly_wages", "taxable_qtrly_wages", "avg_wkly_wage",
            "oty_month3_emplvl_chg")
CLUSTER_FEATURES = ("month3_emplvl", "taxable_qtrly_wages", "avg_wkly_wage", "oty_month3_emplvl_chg")
KEY = ("area_fips", "own_code", "industry_code", "agglvl_code", "size_code", "year", "qtr")


def typed_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wages with a county key, a suppression flag and unknown measures as NULL."""
    w = load_table(spark, data_dir, "wages")
    suppressed = F.coalesce(F.col("disclosure_code") == "N", F.lit(False))
    county = F.when(F.col("area_fips").rlike("^[0-9]{5}$"), F.col("area_fips").cast("long"))
    return w.select(
        "area_fips", county.alias("county_fips"), "own_code", "industry_code", "agglvl_code", "size_code",
        F.col("year").cast("int"), F.col("qtr").cast("int"), suppressed.alias("suppressed"),
        F.col("qtrly_estabs").cast("long"),
        *[F.when(~suppressed, F.col(m).cast("long")).alias(m) for m in MEASURES])


def ingest_wages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The typed wage table, written partitioned by quarter."""
    out = out or output_path(spark, "wages")
    t = typed_wages(spark, data_dir)
    return write_table(t, f"{out}/table", partition_by=["qtr"]).select(*t.columns)


def wage_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per aggregation level and their share of all rows."""
    w = load_table(spark, data_dir, "wages")
    total = w.agg(F.count(F.lit(1))).scalar()
    return w.groupBy("agglvl_code").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "share", F.col("rows") / total)


def county_wage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wage rows per county, named from the election table."""
    w = load_table(spark, data_dir, "wages").where(F.col("area_fips").rlike("^[0-9]{5}$"))
    per = w.groupBy(F.col("area_fips").cast("long").alias("fips")).agg(F.count(F.lit(1)).alias("rows"))
    names = typed_votes(spark, data_dir).where(F.col("fips").isNotNull()).select("fips", "county_name", "state_abbr")
    return per.join(names, "fips", "left").select("fips", "county_name", "state_abbr", "rows")


def most_common_industries(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The industry codes with the most wage rows (ties: smaller code)."""
    per = load_table(spark, data_dir, "wages").groupBy("industry_code").agg(F.count(F.lit(1)).alias("rows"))
    return first_k(per, [F.col("rows").desc(), F.col("industry_code").asc()], k).select(
        "rank", "industry_code", "rows")


def top_paying_industries(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Six-digit industries (level 78) with the largest total wages over the
    year; suppressed rows add nothing."""
    w = typed_wages(spark, data_dir).where(F.col("agglvl_code") == "78")
    per = w.groupBy("industry_code").agg(
        F.sum(F.coalesce(F.col("total_qtrly_wages"), F.lit(0)).cast("decimal(38,0)")).alias("_total"))
    top = first_k(per, [F.col("_total").desc(), F.col("industry_code").asc()], k)
    return top.select("rank", "industry_code", F.col("_total").cast("long").alias("total_wages"))


def cluster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wage rows with all four clustering features known, each row scaled to
    unit Euclidean length; all-zero rows are dropped."""
    w = typed_wages(spark, data_dir).where(~F.col("suppressed"))
    for c in CLUSTER_FEATURES:
        w = w.where(F.col(c).isNotNull())
    norm = F.sqrt(sum((F.col(c).cast("double") ** 2 for c in CLUSTER_FEATURES), F.lit(0.0)))
    w = w.withColumn("_norm", norm).where(F.col("_norm") > 0)
    return w.select("area_fips", *[(F.col(c).cast("double") / F.col("_norm")).alias(f"f_{c}")
                                   for c in CLUSTER_FEATURES])


def wage_vote_clusters(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (2, 3)) -> DataFrame:
    """k-means on normalised wage rows for each k, compared with election
    outcomes: k = 2 against a Democratic majority, k = 3 against vote bands.
    Agreement is reported raw and after mapping each cluster to its most
    frequent label."""
    rows = cluster_rows(spark, data_dir)
    feats = [f"f_{c}" for c in CLUSTER_FEATURES]
    votes = typed_votes(spark, data_dir).where(F.col("fips").isNotNull()).select("fips", "per_dem")
    labels = {
        2: F.when(F.col("per_dem") > 0.5, 1).otherwise(0),
        3: F.when(F.col("per_dem") < 0.4, 0).when(F.col("per_dem") <= 0.6, 1).otherwise(2),
    }
    parts = []
    for k in ks:
        assigned, _ = kmeans_fixed_point(rows, feats, k)
        joined = (assigned.where(F.col("area_fips").rlike("^[0-9]+$"))
                  .withColumn("fips", F.col("area_fips").cast("long"))
                  .join(votes, "fips").withColumn("label", labels[k]))
        parts.append(cluster_agreement(joined, "cluster", "label").select(
            F.lit(k).cast("int").alias("k"), F.col("rows").cast("long"), "raw_agreement", "mapped_agreement"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def county_indicator_panel(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """One row per county with its annual unemployment rate, Democratic
    share and mean weekly wage; counties in any source appear, missing parts
    are NULL. Sources are joined on the integer county code."""
    rate = county_annual_measure(spark, data_dir, RATE, year).select("fips", F.col("value").alias("rate_2016"))
    votes = typed_votes(spark, data_dir).where(F.col("fips").isNotNull()).select("fips", "per_dem")
    w = typed_wages(spark, data_dir).where(
        (F.col("agglvl_code") == "70") & ~F.col("suppressed") & (F.col("year") == year)
        & F.col("county_fips").isNotNull())
    wage = w.groupBy(F.col("county_fips").alias("fips")).agg(F.avg("avg_wkly_wage").alias("avg_weekly_wage"))
    return (rate.join(votes, "fips", "full").join(wage, "fips", "full")
            .select("fips", "rate_2016", "per_dem", "avg_weekly_wage"))


def industry_concentration(spark: SparkSession, data_dir: str, level: str = "74", out: str | None = None) -> DataFrame:
    """Which industries each county depends on: its share of the county's
    employment, and how many times the share over all counties that is.

    One scan gives the months of employment at all four grains (county and
    industry, county, industry, everything), which are written and then set
    against each other. A division by zero gives null.
    """
    w = load_table(spark, data_dir, "wages").where(
        (F.col("agglvl_code") == level) & F.col("area_fips").rlike("^[0-9]{5}$")
        & F.coalesce(F.col("disclosure_code") != "N", F.lit(True)))
    area, industry = F.col("area_fips"), F.col("industry_code")
    jobs = F.sum(F.col("month1_emplvl") + F.col("month2_emplvl") + F.col("month3_emplvl")).cast("long")
    totals = w.groupingSets([[area, industry], [area], [industry], []], area, industry).agg(
        F.grouping_id().alias("grain"), jobs.alias("job_months"))
    totals = write_table(totals, out or output_path(spark, "job-months"))

    def at(grain: int, *columns: str) -> DataFrame:
        return totals.where(F.col("grain") == grain).select(*columns)

    by_area = at(1, "area_fips", F.col("job_months").alias("in_area"))
    by_industry = at(2, "industry_code", F.col("job_months").alias("in_industry"))
    everything = at(3, "job_months").scalar()
    share = F.try_divide("job_months", "in_area")
    usual = F.try_divide(F.col("in_industry"), everything)
    rows = at(0, "area_fips", "industry_code", "job_months").join(by_area, "area_fips").join(by_industry, "industry_code")
    for kind, column in (("area", "area_fips"), ("industry", "industry_code")):
        titles = load_table(spark, data_dir, "lookups").where(F.col("kind") == kind).groupBy(
            F.col("code").alias(column)).agg(F.min("title").alias(f"{kind}_title"))
        rows = rows.join(titles, column, "left")
    return rows.select("area_fips", "industry_code", "area_title", "industry_title", "job_months", share.alias("share"),
                       F.try_divide(share, usual).alias("quotient"))


def county_vote_prediction(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Predict each county's Democratic share from its unemployment, wages and
    industries, and show where the vote surprises.

    A prediction comes from counties of other states only. The features are
    written first, one row per county; a county that lacks some is predicted from
    the others. There is one column per industry sector.
    """
    out = out or output_path(spark, "vote-prediction")
    shares = industry_concentration(spark, data_dir, out=f"{out}/job-months").where(F.col("share").isNotNull()).select(
        F.col("area_fips").cast("long").alias("fips"), "industry_code", "share")
    sectors = sorted(r[0] for r in shares.select("industry_code").distinct().collect())
    wide = shares.groupBy("fips").agg(*[
        F.max(F.when(F.col("industry_code") == code, F.col("share"))).alias(f"sector_{code}") for code in sectors])
    panel = county_indicator_panel(spark, data_dir).drop("per_dem")
    features = write_table(panel.join(wide, "fips", "full"), f"{out}/features")
    votes = load_table(spark, data_dir, "county_votes").dropDuplicates(["combined_fips"]).select(
        "combined_fips", "state_abbr", "per_dem", F.trim("combined_fips").try_cast("long").alias("fips"))
    known = [c for c in features.columns if c != "fips"]
    predicted = predict_from_other_groups(votes.join(features, "fips", "left"), "state_abbr", known, "per_dem", "fit")
    # Sums of parts in any order differ in the last digits, which a rerun must not show.
    share = F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("fit"))), 9)
    return predicted.select("combined_fips", "state_abbr", "per_dem", F.when(F.col("fit").isNotNull(), share).alias(
        "predicted_dem")).withColumn("surprise", F.col("per_dem") - F.col("predicted_dem"))


CODE_COLUMNS = {"level": "agglvl_code", "area": "area_fips", "industry": "industry_code"}


def wage_code_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every level, area and industry code of the wage file or of its title
    lookups, with its title and its number of wage rows, to find codes without
    a title and titles without rows."""
    codes = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("code"))
                                for kind, column in CODE_COLUMNS.items()])).alias("c")
    used = load_table(spark, data_dir, "wages").select(codes).select("c.*").groupBy("kind", "code").agg(
        F.count(F.lit(1)).alias("rows"))
    titles = load_table(spark, data_dir, "lookups").where(F.col("kind").isin(*CODE_COLUMNS)).groupBy(
        "kind", "code").agg(F.min("title").alias("title"), F.lit(True).alias("listed"))
    status = F.when(F.col("listed").isNull(), "untitled").when(F.col("rows").isNull(), "unused").otherwise("ok")
    return used.join(titles, ["kind", "code"], "full").select(
        "kind", "code", "title", F.coalesce("rows", F.lit(0)).alias("rows"), status.alias("status"))


def wage_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The wage questions in one (section, item, value) table: rows per level,
    the county with most rows, the most common and best paid industries, and
    cluster agreement with votes. The typed 64-bit table is written first."""
    out = out or output_path(spark, "wage_report")
    ingest_wages(spark, data_dir, f"{out}/wages")
    levels = wage_level_counts(spark, data_dir).select(
        F.lit("level").alias("section"), F.col("agglvl_code").alias("item"), F.col("rows").alias("value"))
    top_county = first_k(county_wage_rows(spark, data_dir), [F.col("rows").desc(), F.col("fips").asc()], 1)
    county = top_county.select(F.lit("county").alias("section"),
                               F.concat_ws(", ", "county_name", "state_abbr").alias("item"),
                               F.col("rows").alias("value"))
    common = most_common_industries(spark, data_dir).select(
        F.lit("common").alias("section"), F.col("industry_code").alias("item"), F.col("rows").alias("value"))
    paying = top_paying_industries(spark, data_dir).select(
        F.lit("paying").alias("section"), F.col("industry_code").alias("item"),
        F.col("total_wages").alias("value"))
    clusters = wage_vote_clusters(spark, data_dir)
    agreement = clusters.select(F.lit("clusters").alias("section"), F.explode(F.array(
        F.struct(F.concat(F.lit("k"), F.col("k"), F.lit("_raw")).alias("item"), F.col("raw_agreement").alias("value")),
        F.struct(F.concat(F.lit("k"), F.col("k"), F.lit("_mapped")).alias("item"),
                 F.col("mapped_agreement").alias("value")))).alias("_p")).select("section", "_p.item", "_p.value")
    report = section_rows([levels, county, common, paying, agreement])
    return write_table(report, f"{out}/report")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables that state what some jobs return.

WAGE_LEVEL_COUNTS_SQL = """
SELECT agglvl_code, count(*) AS rows, count(*) / (SELECT count(*) FROM wages) AS share
FROM wages GROUP BY agglvl_code
"""

COUNTY_WAGE_ROWS_SQL = """
SELECT w.fips, v.county_name, v.state_abbr, w.rows FROM (
    SELECT CAST(area_fips AS BIGINT) AS fips, count(*) AS rows FROM wages
    WHERE regexp_full_match(area_fips, '[0-9]{5}') GROUP BY 1) w
LEFT JOIN (SELECT DISTINCT ON (combined_fips) TRY_CAST(combined_fips AS BIGINT) AS fips,
                  county_name, state_abbr FROM county_votes) v USING (fips)
"""

MOST_COMMON_INDUSTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, industry_code) AS INTEGER) AS rank, industry_code, rows
FROM (SELECT industry_code, count(*) AS rows FROM wages GROUP BY 1)
ORDER BY rows DESC, industry_code LIMIT 3
"""

TOP_PAYING_INDUSTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, industry_code) AS INTEGER) AS rank, industry_code,
       CAST(total AS BIGINT) AS total_wages
FROM (SELECT industry_code,
             sum(CASE WHEN disclosure_code = 'N' THEN 0 ELSE total_qtrly_wages END) AS total
      FROM wages WHERE agglvl_code = '78' GROUP BY 1)
ORDER BY total DESC, industry_code LIMIT 3
"""

INGEST_WAGES_SQL = """
SELECT area_fips, CASE WHEN regexp_full_match(area_fips, '[0-9]{5}') THEN CAST(area_fips AS BIGINT) END
           AS county_fips,
       own_code, industry_code, agglvl_code, size_code, year, qtr,
       coalesce(disclosure_code = 'N', false) AS suppressed, qtrly_estabs,
       CASE WHEN coalesce(disclosure_code = 'N', false) THEN NULL ELSE month3_emplvl END AS month3_emplvl,
       CASE WHEN coalesce(disclosure_code = 'N', false) THEN NULL ELSE total_qtrly_wages END AS total_qtrly_wages,
       CASE WHEN coalesce(disclosure_code = 'N', false) THEN NULL ELSE taxable_qtrly_wages END
           AS taxable_qtrly_wages,
       CASE WHEN coalesce(disclosure_code = 'N', false) THEN NULL ELSE avg_wkly_wage END AS avg_wkly_wage,
       CASE WHEN coalesce(disclosure_code = 'N', false) THEN NULL ELSE oty_month3_emplvl_chg END
           AS oty_month3_emplvl_chg
FROM wages
"""

COUNTY_INDICATOR_PANEL_SQL = """
WITH v AS (SELECT DISTINCT ON (trim(series_id), year, period) trim(series_id) AS sid, year, period, value
           FROM la_values),
rate AS (SELECT CAST(substr(sid, 6, 5) AS BIGINT) AS fips, value AS rate_2016 FROM v
         WHERE regexp_full_match(sid, 'LAUCN[0-9]{5}0000000003') AND year = 2016 AND period = 'M13'),
votes AS (SELECT DISTINCT ON (combined_fips) TRY_CAST(trim(combined_fips) AS BIGINT) AS fips, per_dem
          FROM county_votes WHERE regexp_full_match(trim(combined_fips), '[0-9]+')),
wage AS (SELECT CAST(area_fips AS BIGINT) AS fips, avg(avg_wkly_wage) AS avg_weekly_wage FROM wages
         WHERE agglvl_code = '70' AND coalesce(disclosure_code, '') <> 'N' AND year = 2016
           AND regexp_full_match(area_fips, '[0-9]{5}') GROUP BY 1)
SELECT coalesce(rate.fips, votes.fips, wage.fips) AS fips, rate_2016, per_dem, avg_weekly_wage
FROM rate FULL JOIN votes ON rate.fips = votes.fips
FULL JOIN wage ON wage.fips = coalesce(rate.fips, votes.fips)
"""

INDUSTRY_CONCENTRATION_SQL = """
WITH w AS (SELECT area_fips, industry_code, CAST(sum(month1_emplvl + month2_emplvl + month3_emplvl) AS BIGINT) AS job_months
           FROM wages WHERE agglvl_code = '74' AND regexp_full_match(area_fips, '[0-9]{5}')
             AND coalesce(disclosure_code, '') <> 'N' GROUP BY ALL),
s AS (SELECT *, job_months / nullif(sum(job_months) OVER (PARTITION BY area_fips), 0) AS share,
             sum(job_months) OVER (PARTITION BY industry_code) / nullif(sum(job_months) OVER (), 0) AS usual FROM w)
SELECT area_fips, industry_code, (SELECT min(title) FROM lookups WHERE kind = 'area' AND code = area_fips) AS area_title,
       (SELECT min(title) FROM lookups WHERE kind = 'industry' AND code = industry_code) AS industry_title,
       job_months, share, share / nullif(usual, 0) AS quotient
FROM s
"""

ORACLE_SQL = {
    "industry_concentration": INDUSTRY_CONCENTRATION_SQL,
    "ingest_wages": INGEST_WAGES_SQL,
    "county_indicator_panel": COUNTY_INDICATOR_PANEL_SQL,
    "wage_level_counts": WAGE_LEVEL_COUNTS_SQL,
    "county_wage_rows": COUNTY_WAGE_ROWS_SQL,
    "most_common_industries": MOST_COMMON_INDUSTRIES_SQL,
    "top_paying_industries": TOP_PAYING_INDUSTRIES_SQL,
}
