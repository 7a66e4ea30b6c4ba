"""Education and income by country.

``education`` has one row per country, year, age group, sex and metric; ``gdp``
has one row per country and a column for each year, such as ``y1970``. Places
to draw countries at are in ``lookups``. Countries are matched by code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.core import rows_at_max, unpivot_periods
from tessera.session import load_table, output_path, write_table

SCHOOL_YEARS = "Education Per Capita"
FIRST, LAST = 1970, 2015


def schooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean years of education, repeated rows once."""
    return load_table(spark, data_dir, "education").where(F.col("metric") == SCHOOL_YEARS).dropDuplicates(
        ["location_code", "year", "age_group", "sex"])


def yearly_gdp(gdp: DataFrame) -> DataFrame:
    """``gdp`` with a row for each country and year that has a value. The year
    columns are found in the table, whichever it has."""
    years = {c: c[1:] for c in gdp.columns if re.fullmatch(r"y\d{4}", c)}
    return unpivot_periods(gdp.select("country_code", *[F.col(c).alias(y) for c, y in years.items()]),
                           ["country_code"], list(years.values()), "year", "gdp")


def gdp_in(gdp: DataFrame, year: int) -> Column:
    """The column of a year, null if the table lacks it."""
    return F.col(f"y{year}") if f"y{year}" in gdp.columns else F.lit(None).cast("double")


def education_gdp_panel(spark: SparkSession, data_dir: str, first: int = FIRST, last: int = LAST,
                        age_group: str = "25 to 34") -> DataFrame:
    """One row per country and year that has both income and education, with
    the country's place on a map and how its income grew from ``first`` to
    ``last``. All countries with the largest increase are marked."""
    gdp = load_table(spark, data_dir, "gdp").dropDuplicates(["country_code"])
    means = schooling(spark, data_dir).where(
        (F.col("age_group") == age_group) & F.col("sex").isin("Females", "Males") & F.col("mean").isNotNull()).groupBy(
        F.col("location_code").alias("country_code"), F.col("year").cast("int").alias("year")).agg(
        *[F.max(F.when(F.col("sex") == sex, F.col("mean"))).alias(name)
          for sex, name in (("Females", "female_years"), ("Males", "male_years"))])
    increase = gdp_in(gdp, last) - gdp_in(gdp, first)
    growth = gdp.select("country_code", increase.alias("gdp_increase"),
                        F.try_divide(increase, gdp_in(gdp, first)).alias("gdp_growth"))
    panel = means.join(yearly_gdp(gdp), ["country_code", "year"])
    countries = panel.select("country_code").distinct().join(growth, "country_code")
    largest = countries.agg(F.max("gdp_increase")).scalar()
    places = load_table(spark, data_dir, "lookups").where(F.col("kind") == "country").dropDuplicates(["code"]).select(
        F.col("code").alias("country_code"), "latitude", "longitude")
    return panel.join(growth, "country_code").join(places, "country_code", "left").select(
        "country_code", "year", "female_years", "male_years", "gdp", "latitude", "longitude", "gdp_increase",
        "gdp_growth", F.coalesce(F.col("gdp_increase") == largest, F.lit(False)).alias("largest_increase"))


def education_income_report(spark: SparkSession, data_dir: str, first: int = FIRST, last: int = LAST,
                            out: str | None = None) -> DataFrame:
    """The countries with the most schooling, with the highest and lowest
    income, and where both grew most, all ties included, written as one table."""
    means = schooling(spark, data_dir).where(F.col("mean").isNotNull()).select(
        "age_group", "sex", F.col("location_code").alias("country_code"), F.col("location_name").alias("country_name"),
        F.col("year").cast("int").alias("year"), F.col("mean").alias("value"))
    groups = ["age_group", "sex"]

    def increase(end: Column, start: Column) -> Column:
        return F.round(end - start, 6).alias("value")

    spans = means.where(F.col("year").isin(first, last)).groupBy(*groups, "country_code").agg(
        F.max("country_name").alias("country_name"),
        *[F.max(F.when(F.col("year") == y, F.col("value"))).alias(name) for y, name in ((first, "start"), (last, "end"))])
    grown = spans.select(*groups, "country_code", "country_name", F.lit(last).alias("year"),
                         increase(F.col("end"), F.col("start"))).where(F.col("value").isNotNull())
    gdp = load_table(spark, data_dir, "gdp").dropDuplicates(["country_code"])

    def income(year: int, value: Column) -> DataFrame:
        return gdp.select(F.lit("all").alias("age_group"), F.lit("all").alias("sex"), "country_code", "country_name",
                          F.lit(year).alias("year"), value.alias("value")).where(F.col("value").isNotNull())

    def least(df: DataFrame) -> DataFrame:
        return rows_at_max(df.withColumn("value", -F.col("value")), "value").withColumn("value", -F.col("value"))

    answers = [("highest_education", rows_at_max(means, "value")),
               ("largest_education_increase", rows_at_max(grown, "value", groups))]
    for year in (first, last):
        answers += [("largest_gdp", rows_at_max(income(year, gdp_in(gdp, year)), "value")),
                    ("smallest_gdp", least(income(year, gdp_in(gdp, year))))]
    answers.append(("largest_gdp_increase", rows_at_max(
        income(last, increase(gdp_in(gdp, last), gdp_in(gdp, first))), "value")))
    columns = [*groups, "country_code", "country_name", "year", "value"]
    report = None
    for question, rows in answers:
        part = rows.select(F.lit(question).alias("question"), *columns)
        report = part if report is None else report.unionByName(part)
    return write_table(report, out or output_path(spark, "education-income-report"))


# ---------------------------------------------------------------- DuckDB statements
EDUCATION_GDP_PANEL_SQL = """
WITH g AS (UNPIVOT (SELECT DISTINCT ON (country_code) * FROM gdp) ON COLUMNS('^y[0-9]{4}$') INTO NAME y VALUE gdp),
e AS (SELECT location_code AS country_code, year, max(mean) FILTER (WHERE sex = 'Females') AS female_years,
             max(mean) FILTER (WHERE sex = 'Males') AS male_years
      FROM education WHERE metric = 'Education Per Capita' AND age_group = '25 to 34' AND sex <> 'Both' GROUP BY ALL),
p AS (SELECT e.*, g.gdp FROM e JOIN g ON e.country_code = g.country_code AND 'y' || e.year = g.y),
i AS (SELECT DISTINCT country_code, y2015 - y1970 AS gdp_increase, (y2015 - y1970) / nullif(y1970, 0) AS gdp_growth FROM gdp)
SELECT country_code, year, female_years, male_years, gdp, latitude, longitude, gdp_increase, gdp_growth,
       coalesce(gdp_increase = (SELECT max(gdp_increase) FROM i WHERE country_code IN (SELECT country_code FROM p)), false)
FROM p JOIN i USING (country_code)
LEFT JOIN (SELECT DISTINCT code AS country_code, latitude, longitude FROM lookups WHERE kind = 'country') USING (country_code)
"""

ORACLE_SQL = {"education_gdp_panel": EDUCATION_GDP_PANEL_SQL}
