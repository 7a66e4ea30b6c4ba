"""Jobs over text files that arrive line by line.

``text_lines`` has one row per line, with its file and its number there. Two
kinds of file come in: a city's daily weather, in which two lines lead (free
text and column names), and admissions, which have no header. Lines that do not
fit their file's form are quarantined with their text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import as_number, colour_between
from tessera.operators.core import histogram, section_rows
from tessera.operators.models import assemble, in_full_tasks, multiclass_classifiers, side_by_side
from tessera.session import load_table, output_path, write_table

LEADING_LINES = 2
CITY_FIELDS = ("day", "day_of_year", "month", "site", "year", "precipitation", "mean", "high", "low")
WET = 1.0  # inches on a wet day
TOP_HIGH = 111
YEAR_COLOURS = ((1945.0, (0, 0, 0)), (1960.0, (0, 255, 0)), (1985.0, (0, 0, 255)), (2014.0, (255, 0, 0)))

ADMISSION_CELLS = 47
CLASSES = 5


def file_lines(spark: SparkSession, data_dir: str, name: str = "") -> DataFrame:
    """The lines of all files, or of those whose name starts with ``name``,
    copies once."""
    return load_table(spark, data_dir, "text_lines").where(F.col("source_file").startswith(name)).dropDuplicates(
        ["source_file", "line_no"])


def city_days(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Cities' days with their measures, null where a measure is no number.

    Exactly the leading lines of each file are skipped, by their numbers. A
    line without nine fields or a real date is left out, and written to
    ``quarantine`` if that is given.
    """
    lines = file_lines(spark, data_dir, "city_").where(F.col("line_no") > LEADING_LINES)
    cells = lines.withColumn("cells", F.split("line", ",", -1))
    named = {name: F.trim(F.get("cells", i)) for i, name in enumerate(CITY_FIELDS)}
    date = F.try_to_date(F.concat_ws("-", *[named[c] for c in ("year", "month", "day")]), "yyyy-M-d")
    dated = cells.withColumn("date", F.when(F.size("cells") == len(CITY_FIELDS), date))
    if quarantine:
        write_table(dated.where("date is null").select("source_file", "line_no", "line"), quarantine)
    return dated.where("date is not null").select(
        "source_file", "line_no", "date", *[as_number(named[c]).alias(c) for c in (
            "day_of_year", "precipitation", "mean", "high", "low")])


def city_weather_summary(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each city's hottest and wettest day, share of wet days, mean and upper
    median of the highs of each month, and histogram of the highs of each
    decade. The typed days and the quarantine are written first."""
    out = out or output_path(spark, "city-weather")
    days = write_table(city_days(spark, data_dir, f"{out}/quarantine"), f"{out}/days")
    high, rain = F.col("high"), F.col("precipitation")

    def peak(value: Column) -> Column:  # the earliest day of the largest value
        return F.min(F.when(value.isNotNull(), F.struct((-value).alias("v"), "date")))

    per_city = days.groupBy("source_file").agg(
        peak(high).alias("hottest"), peak(rain).alias("wettest"),
        F.avg(F.when(rain.isNotNull(), (rain >= WET).cast("double"))).alias("wet_share"))
    peaks = [F.struct(F.lit(name).alias("section"), F.date_format(f"{name}.date", "yyyy-MM-dd").alias("item"),
                      (-F.col(f"{name}.v")).alias("value")) for name in ("hottest", "wettest")]
    share = F.struct(F.lit("wet_share").alias("section"), F.lit("all").alias("item"), F.col("wet_share").alias("value"))
    months = days.where(high.isNotNull()).groupBy("source_file", F.month("date").cast("string").alias("item")).agg(
        F.avg("high").alias("mean"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY high DESC)").alias("median"))
    statistics = [F.struct(F.lit(f"month_{name}").alias("section"), "item", F.col(name).alias("value"))
                  for name in ("mean", "median")]
    decade = (F.floor(F.year("date") / 10) * 10).cast("int").alias("decade")
    bins = histogram(days.where(high.isNotNull()).select("source_file", decade, "high"), "high", 0.0, 1.0, TOP_HIGH,
                     facets=["source_file", "decade"])
    parts = [per_city.select("source_file", F.inline(F.array(*peaks, share))),
             months.select("source_file", F.inline(F.array(*statistics))),
             bins.select("source_file", F.lit("histogram").alias("section"), F.concat_ws(":", "decade", "bin").alias("item"),
                         F.col("count").cast("double").alias("value"))]
    report = parts[0].unionByName(parts[1]).unionByName(parts[2]).where("value is not null")
    return write_table(report, f"{out}/report")


def city_weather_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart points of the cities' daily highs on an axis of fractional years,
    sized by precipitation and coloured by year."""
    year = F.year("date")
    colours = colour_between(year.cast("double"), YEAR_COLOURS)
    return city_days(spark, data_dir).where("high is not null").select(
        "source_file", "line_no", (year + F.col("day_of_year") / 365).alias("time_axis"), "high",
        (F.col("precipitation") + 4).alias("size"), *[c.alias(n) for c, n in zip(colours, ("red", "green", "blue"))])


def applicants(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """The numbers of each admissions line as ``cells``, 0.0 where a cell is no
    number. Lines of another width are left out, and written to ``quarantine``
    if that is given."""
    lines = file_lines(spark, data_dir, "admissions").withColumn("texts", F.split("line", "\t", -1))
    fits = F.size("texts") == ADMISSION_CELLS
    if quarantine:
        write_table(lines.where(~fits).select("source_file", "line_no", "line"), quarantine)
    cells = F.transform("texts", lambda cell: F.coalesce(as_number(cell), F.lit(0.0)))
    return lines.where(fits).select("source_file", "line_no", cells.alias("cells"))


def admissions_report(spark: SparkSession, data_dir: str, top: int = 3, out: str | None = None) -> DataFrame:
    """The size of the admissions file, its classes (the last column rounded
    down), its constant columns, and the columns most correlated with the
    class. All columns are measured in one grouped aggregate."""
    out = out or output_path(spark, "admissions")
    rows = write_table(applicants(spark, data_dir, f"{out}/quarantine"), f"{out}/applicants")
    last = F.get("cells", ADMISSION_CELLS - 1)
    columns = write_table(rows.select(last.alias("y"), F.posexplode("cells").alias("column", "x")).groupBy("column").agg(
        F.min("x").alias("least"), F.max("x").alias("most"), F.min("y").alias("least_y"), F.max("y").alias("most_y"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("correlation")),
        f"{out}/columns")
    item = F.concat(F.lit("c"), "column").alias("item")
    strongest = columns.where((F.col("least") < F.col("most")) & (F.col("least_y") < F.col("most_y"))
                              & (F.col("column") < ADMISSION_CELLS - 1)).orderBy(
        F.abs("correlation").desc(), "column").limit(top)
    sizes = rows.agg(F.count("*").alias("rows"), F.lit(ADMISSION_CELLS).alias("columns"))
    report = section_rows([
        sizes.select(F.lit("shape").alias("section"), F.inline(F.array(*[
            F.struct(F.lit(name).alias("item"), F.col(name).cast("double").alias("value")) for name in ("rows", "columns")]))),
        rows.groupBy(F.floor(last).cast("string").alias("item")).agg(F.count("*").alias("value")).select(
            F.lit("class").alias("section"), "item", "value"),
        columns.where("least = most").select(F.lit("constant").alias("section"), item, F.col("least").alias("value")),
        strongest.select(F.lit("correlate").alias("section"), item, F.col("correlation").alias("value"))])
    return write_table(report, f"{out}/report")


def scaled(rows: DataFrame, train: Column, features: Sequence[str]) -> DataFrame:
    """Features from 0 to 1 over the training rows, and held-out ones cut off
    there, as some classifiers take no negative numbers."""
    ranges = rows.where(train).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in features for f in (F.min, F.max)]).first()
    out = []
    for c in features:
        low, high = ranges[f"min_{c}"] or 0.0, ranges[f"max_{c}"] or 0.0
        out.append(F.least(F.greatest((F.col(c) - low) / ((high - low) or 1.0), F.lit(0.0)), F.lit(1.0)).alias(c))
    return rows.select(*[c for c in rows.columns if c not in features], *out)


def admissions_classifier_comparison(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Six classifiers on admissions, for all five classes and for classes 0
    and 1 against the rest, fitted on about four fifths of the lines and scored
    on the others, which a hash of file and line number picks.

    Boosted trees and the linear SVM tell only two classes apart and are
    unsupported for more. Without training lines of two classes there is
    nothing to fit, which the status says.
    """
    features = [f"c{i}" for i in range(ADMISSION_CELLS - 1)]
    held_out = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(5)) == 0
    rows = applicants(spark, data_dir).select(
        held_out.alias("held_out"), F.floor(F.get("cells", ADMISSION_CELLS - 1)).alias("class"),
        *[F.get("cells", i).alias(c) for i, c in enumerate(features)]).where(F.col("class").between(0, CLASSES - 1))
    ready = assemble(scaled(rows, ~F.col("held_out"), features), features).select("held_out", "class", "features")

    def scores(model, train: DataFrame, test: DataFrame, classes: int) -> tuple[float | None, float]:
        scored = model.fit(train).transform(test)
        area = BinaryClassificationEvaluator(numBins=0).evaluate(scored) if classes == 2 else None
        return area, MulticlassClassificationEvaluator(metricName="f1").evaluate(scored)

    results, fits, kept = [], [], []
    for task, label, classes in (("multiclass", F.col("class"), CLASSES),
                                 ("binary", (F.col("class") < 2).cast("int"), 2)):
        data = ready.select("held_out", "features", label.cast("double").alias("label")).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(data)
        full = in_full_tasks(data)
        train, test = full.where("not held_out"), full.where("held_out")
        count, several = test.count(), train.select("label").distinct().count() > 1
        for name, model in classifiers(len(features), classes, seed).items():
            if model is None or not several or not count:
                results.append((task, name, "unsupported" if model is None else "too few lines", count, None, None))
                continue
            fits.append(((task, name, "ok", count), partial(scores, model, train, test, classes)))
    measured = side_by_side(spark, [fit for _, fit in fits])
    results += [(*row, *found) for (row, _), found in zip(fits, measured)]
    for data in kept:
        data.unpersist()
    return spark.createDataFrame(results, "task string, classifier string, status string, test_rows long, "
                                          "area_under_roc double, weighted_f1 double")


def classifiers(features: int, classes: int, seed: int) -> dict:
    """The compared classifiers by name, none where one can't tell so many
    classes apart."""
    models = multiclass_classifiers(features, classes, seed)
    chosen = {name: models[name] for name in ("random_forest", "perceptron", "naive_bayes")}
    chosen["one_vs_rest"] = models["boosted_trees"]
    for name in ("boosted_trees", "linear_svc"):
        chosen[name] = models[name].getClassifier() if classes == 2 else None
    return chosen


# ---------------------------------------------------------------- DuckDB statements
CITY_CTE = """
WITH l AS (SELECT DISTINCT ON (source_file, line_no) *, string_split(line, ',') AS f FROM text_lines
           WHERE source_file LIKE 'city\\_%' ESCAPE '\\' AND line_no > 2),
d AS (SELECT source_file, line_no, TRY_CAST(f[2] AS DOUBLE) AS doy, TRY_CAST(f[6] AS DOUBLE) AS rain,
             TRY_CAST(f[8] AS DOUBLE) AS high, try_strptime(f[5] || '-' || f[3] || '-' || f[1], '%Y-%m-%d') AS day
      FROM l WHERE len(f) = 9)
"""

CITY_WEATHER_SUMMARY_SQL = CITY_CTE + """
, c AS (SELECT source_file, CAST(floor(year(day) / 10) * 10 AS INTEGER) AS decade, CASE WHEN high BETWEEN 0 AND 111 THEN least(floor(high), 110) END AS bin FROM d
        WHERE day IS NOT NULL AND high IS NOT NULL),
g AS (SELECT source_file, decade, i AS bin FROM (SELECT DISTINCT source_file, decade FROM c), range(111) r(i))
SELECT source_file, 'hottest', strftime(min(day), '%Y-%m-%d'), high FROM d
WHERE day IS NOT NULL AND high = (SELECT max(high) FROM d e WHERE e.source_file = d.source_file) GROUP BY source_file, high
UNION ALL SELECT source_file, 'wettest', strftime(min(day), '%Y-%m-%d'), rain FROM d
WHERE day IS NOT NULL AND rain = (SELECT max(rain) FROM d e WHERE e.source_file = d.source_file) GROUP BY source_file, rain
UNION ALL SELECT source_file, 'wet_share', 'all', count(*) FILTER (WHERE rain >= 1) / count(rain) FROM d GROUP BY source_file
UNION ALL SELECT source_file, 'month_mean', CAST(month(day) AS VARCHAR), avg(high) FROM d WHERE high IS NOT NULL GROUP BY ALL
UNION ALL SELECT source_file, 'month_median', CAST(month(day) AS VARCHAR), list_sort(list(high))[count(high) // 2 + 1] FROM d
WHERE high IS NOT NULL GROUP BY source_file, month(day)
UNION ALL SELECT source_file, 'histogram', g.decade || ':' || g.bin, CAST(count(c.bin) AS DOUBLE)
FROM g LEFT JOIN c USING (source_file, decade, bin) GROUP BY source_file, g.decade, g.bin
"""

CITY_WEATHER_POINTS_SQL = CITY_CTE + """
SELECT source_file, line_no, y + doy / 365, high, rain + 4,
       CASE WHEN y < 1985 THEN 0.0 ELSE 255 * (y - 1985) / 29 END,
       CASE WHEN y < 1945 THEN 0.0 WHEN y < 1960 THEN 255 * (y - 1945) / 15 WHEN y < 1985 THEN 255 * (1985 - y) / 25 ELSE 0.0 END,
       CASE WHEN y < 1960 THEN 0.0 WHEN y < 1985 THEN 255 * (y - 1960) / 25 ELSE 255 * (2014 - y) / 29 END
FROM (SELECT *, year(day) AS y FROM d WHERE day IS NOT NULL AND high IS NOT NULL)
"""

ORACLE_SQL = {"city_weather_summary": CITY_WEATHER_SUMMARY_SQL, "city_weather_points": CITY_WEATHER_POINTS_SQL}
