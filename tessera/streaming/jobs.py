"""Streaming versions of three jobs: daily extremes of weather readings,
daily post counts per account category, and the latest answer per user and
question.

Each job reads its table as a stream of files, handles every micro-batch
with ``foreachBatch`` (filter, reduce within the batch, write the batch to
the keyed sink, which merges older batches) and keeps its progress in a checkpoint. The final table is
the keyed sink reduced per key, so stopping and restarting a job, or cutting
the input into other batches, gives the same result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tessera.functions import parse_month_day_year, parse_yyyymmdd
from tessera.operators.core import latest_per_key
from tessera.plans.tweets import valid_rows
from tessera.session import load_table, output_path
from tessera.streaming.sink import init_parts, read_parts, run_to_end, stream_table, write_batch

READING_KEY = ["station_id", "day", "obs_type"]
READING_PARTS = StructType([
    StructField("station_id", StringType()), StructField("day", StringType()),
    StructField("obs_type", StringType()), StructField("loaded_at", TimestampNTZType()),
    StructField("obs_value", DoubleType()), StructField("q_flag", StringType())])
LATE_PARTS = StructType([StructField("late_rows", LongType())])
POST_PARTS = StructType([
    StructField("tweet_id", LongType()), StructField("source_file", StringType()),
    StructField("account_category", StringType()), StructField("publish_date", StringType()),
    StructField("harvested_date", StringType())])
ANSWER_PARTS = StructType([
    StructField("userid", LongType()), StructField("quizid", LongType()),
    StructField("question_id", LongType()), StructField("question_type", IntegerType()),
    StructField("correct", IntegerType()), StructField("answer_time", TimestampNTZType())])


def _schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    return load_table(spark, data_dir, name).schema


# ---------------------------------------------------------------- daily extremes


def current_readings(rows: DataFrame) -> DataFrame:
    """The reading of each station, day and element that was loaded last."""
    return latest_per_key(rows, READING_KEY, ["loaded_at", "obs_value"], ["q_flag"])


def run_daily_extremes(spark: SparkSession, data_dir: str, out: str, late_days: int = 30,
                       files_per_batch: int | None = None) -> None:
    """Consume the observation files available now into the keyed sink.

    A row is too late when it arrived more than ``late_days`` days after the
    start of its day; late rows are dropped and counted per batch. The other
    rows are reduced per (station, day, element) within the batch.
    """
    stream = stream_table(spark, data_dir, "observations", _schema(spark, data_dir, "observations"),
                          files_per_batch)
    init_parts(spark, out, "readings", READING_PARTS)
    init_parts(spark, out, "late", LATE_PARTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = parse_yyyymmdd(F.col("day")).cast("timestamp_ntz")
        limit = start + F.make_interval(days=F.lit(late_days))
        tagged = batch.select(*READING_KEY, "loaded_at", "obs_value", "q_flag",
                              start.isNotNull().alias("_dated"),
                              F.coalesce(F.col("loaded_at") > limit, F.lit(False)).alias("_late"))
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            late = tagged.select(F.col("_late").cast("long").alias("late_rows"))
            write_batch(late, out, batch_id, "late", lambda rows: rows.agg(F.sum("late_rows").alias("late_rows")))
            kept = tagged.where(F.col("_dated") & ~F.col("_late")).select(*READING_PARTS.names)
            write_batch(kept, out, batch_id, "readings", current_readings)
        finally:
            tagged.unpersist()

    run_to_end(stream, handle, f"{out}/checkpoint")


def daily_extremes_table(spark: SparkSession, out: str) -> DataFrame:
    """The keyed sink as station-day highs and lows: current reading per key
    (flagged keys absent), one row per station-day with a high or a low."""
    rows = read_parts(spark, out, "readings", READING_PARTS)
    cur = current_readings(rows).where(F.col("q_flag").isNull() & F.col("obs_type").isin("TMAX", "TMIN"))
    daily = cur.groupBy("station_id", parse_yyyymmdd(F.col("day")).alias("day")).agg(
        F.max(F.when(F.col("obs_type") == "TMAX", F.col("obs_value"))).alias("tmax"),
        F.max(F.when(F.col("obs_type") == "TMIN", F.col("obs_value"))).alias("tmin"))
    return daily.select("station_id", "day", "tmax", "tmin", (F.col("tmax") - F.col("tmin")).alias("range"))


def late_row_count(spark: SparkSession, out: str) -> int:
    """Rows dropped as too late over all batches so far."""
    total = read_parts(spark, out, "late", LATE_PARTS).agg(F.sum("late_rows")).collect()[0][0]
    return int(total or 0)


def stream_daily_extremes(spark: SparkSession, data_dir: str, out: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Streaming: each station-day's high and low kept current as readings
    arrive, rows arriving more than 30 days late ignored."""
    out = out or output_path(spark, "stream_daily_extremes")
    run_daily_extremes(spark, data_dir, out, files_per_batch=files_per_batch)
    return daily_extremes_table(spark, out)


# ---------------------------------------------------------------- category counts


def first_copies(rows: DataFrame) -> DataFrame:
    """Each post once, from its smallest shard."""
    return latest_per_key(rows, ["tweet_id"], ["source_file"],
                          ["account_category", "publish_date", "harvested_date"], smallest=True)


def run_category_counts(spark: SparkSession, data_dir: str, out: str,
                        files_per_batch: int | None = None) -> None:
    """Consume tweet shards into the keyed sink of valid posts (one row per
    post and shard within a batch)."""
    stream = stream_table(spark, data_dir, "tweets", _schema(spark, data_dir, "tweets"), files_per_batch)
    init_parts(spark, out, "posts", POST_PARTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(valid_rows(batch)).select(*POST_PARTS.names)
        write_batch(rows, out, batch_id, "posts", first_copies)

    run_to_end(stream, handle, f"{out}/checkpoint")


def category_counts_table(spark: SparkSession, out: str, late_days: int = 7) -> DataFrame:
    """Distinct posts per account category and publication day.

    Each post is taken once, from its smallest shard; it is dropped when a
    date does not parse or when it was harvested more than ``late_days``
    days after publication.
    """
    rows = read_parts(spark, out, "posts", POST_PARTS)
    pub = parse_month_day_year(F.col("publish_date"))
    harvest = parse_month_day_year(F.col("harvested_date"))
    timely = pub.isNotNull() & harvest.isNotNull() & (harvest <= pub + F.make_interval(days=F.lit(late_days)))
    return (first_copies(rows).where(timely).groupBy("account_category", F.to_date(pub).alias("publish_day"))
            .agg(F.count(F.lit(1)).alias("posts")))


def stream_category_daily_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Streaming: distinct posts per account category and publication day."""
    out = out or output_path(spark, "stream_category_daily_counts")
    run_category_counts(spark, data_dir, out, files_per_batch)
    return category_counts_table(spark, out)


# ---------------------------------------------------------------- latest answers


def run_latest_answers(spark: SparkSession, data_dir: str, out: str,
                       files_per_batch: int | None = None) -> None:
    """Consume answer files into the keyed sink of distinct timed answers."""
    stream = stream_table(spark, data_dir, "code_answers", _schema(spark, data_dir, "code_answers"),
                          files_per_batch)
    init_parts(spark, out, "answers", ANSWER_PARTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("answer_time").isNotNull()).select(*ANSWER_PARTS.names)
        write_batch(rows, out, batch_id, "answers", DataFrame.distinct)

    run_to_end(stream, handle, f"{out}/checkpoint")


def latest_answers_table(spark: SparkSession, out: str) -> DataFrame:
    """One row per (user, question): the latest answer (ties: the right one)
    and the number of distinct answers seen."""
    rows = read_parts(spark, out, "answers", ANSWER_PARTS).distinct()
    best = F.max(F.struct("answer_time", "correct", "quizid", "question_type")).alias("_b")
    return rows.groupBy("userid", "question_id").agg(best, F.count(F.lit(1)).alias("attempts")).select(
        "userid", "question_id", "_b.quizid", "_b.question_type", "_b.correct", "_b.answer_time", "attempts")


def stream_latest_answers(spark: SparkSession, data_dir: str, out: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Streaming upsert of each user's latest answer per question."""
    out = out or output_path(spark, "stream_latest_answers")
    run_latest_answers(spark, data_dir, out, files_per_batch)
    return latest_answers_table(spark, out)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the whole tables (views under their names) that state
# the final result of each stream, however its input was cut into batches.

STREAM_DAILY_EXTREMES_SQL = """
WITH kept AS (
    SELECT * FROM observations
    WHERE try_strptime(day, '%Y%m%d') IS NOT NULL
      AND loaded_at <= CAST(strptime(day, '%Y%m%d') AS TIMESTAMP) + INTERVAL 30 DAY
    QUALIFY row_number() OVER (PARTITION BY station_id, day, obs_type
                               ORDER BY loaded_at DESC, obs_value DESC, q_flag DESC NULLS LAST) = 1)
SELECT station_id, CAST(strptime(day, '%Y%m%d') AS DATE) AS day,
       max(obs_value) FILTER (WHERE obs_type = 'TMAX') AS tmax,
       max(obs_value) FILTER (WHERE obs_type = 'TMIN') AS tmin,
       max(obs_value) FILTER (WHERE obs_type = 'TMAX') - max(obs_value) FILTER (WHERE obs_type = 'TMIN') AS range
FROM kept WHERE q_flag IS NULL AND obs_type IN ('TMAX', 'TMIN') GROUP BY 1, 2
"""

STREAM_CATEGORY_DAILY_COUNTS_SQL = """
WITH posts AS (
    SELECT DISTINCT ON (tweet_id) * FROM tweets
    WHERE regexp_full_match(following, '[0-9]+') AND regexp_full_match(followers, '[0-9]+')
      AND regexp_full_match(updates, '[0-9]+')
    ORDER BY tweet_id, source_file),
timed AS (SELECT account_category, try_strptime(publish_date, '%-m/%-d/%Y %-H:%M') AS p,
                 try_strptime(harvested_date, '%-m/%-d/%Y %-H:%M') AS h FROM posts)
SELECT account_category, CAST(p AS DATE) AS publish_day, count(*) AS posts FROM timed
WHERE p IS NOT NULL AND h IS NOT NULL AND h <= p + INTERVAL 7 DAY GROUP BY 1, 2
"""

STREAM_LATEST_ANSWERS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM code_answers WHERE answer_time IS NOT NULL)
SELECT userid, question_id, arg_max(quizid, (answer_time, correct)) AS quizid,
       arg_max(question_type, (answer_time, correct)) AS question_type,
       arg_max(correct, (answer_time, correct)) AS correct, max(answer_time) AS answer_time,
       count(*) AS attempts
FROM rows GROUP BY 1, 2
"""

ORACLE_SQL = {
    "stream_daily_extremes": STREAM_DAILY_EXTREMES_SQL,
    "stream_category_daily_counts": STREAM_CATEGORY_DAILY_COUNTS_SQL,
    "stream_latest_answers": STREAM_LATEST_ANSWERS_SQL,
}
