"""Quiz answer-log jobs: attempts, success rates, leaders and retries.

``code_answers`` has one row per attempt at a question: user, quiz,
question, question type (one per quiz), whether the answer was right, and
when it was given (whole seconds; a few times are missing). Users retry
wrong answers; a few rows repeat exactly and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.core import number_within, question_rows, top_ranked
from tessera.session import load_table, output_path, write_table

ANSWER_COLUMNS = ("userid", "quizid", "question_id", "question_type", "correct", "answer_time")


def answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer log with exact repeats counted once."""
    return load_table(spark, data_dir, "code_answers").select(*ANSWER_COLUMNS).distinct()


def number_attempts(log: DataFrame) -> DataFrame:
    """Number each user's attempts at a question in time order (missing
    times last, then wrong before right) and mark the first right one.

    Numbering runs per (user, question, answer day) with offsets from the
    earlier days, so one user hammering one question is still spread over
    tasks; the first right attempt is a grouped minimum joined back.
    """
    order = [F.col("answer_time").asc_nulls_last(), F.col("correct").asc()]
    numbered = number_within(log, ["userid", "question_id"], order, F.to_date("answer_time"), name="attempt")
    first = (numbered.where(F.col("correct") == 1).groupBy("userid", "question_id")
             .agg(F.min("attempt").alias("_first")))
    joined = numbered.join(first, ["userid", "question_id"], "left")
    return joined.select(*ANSWER_COLUMNS, "attempt",
                         F.coalesce(F.col("attempt") == F.col("_first"), F.lit(False)).alias("first_correct"))


def ingest_quiz_answers(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The attempt table: repeats removed, attempts numbered, written."""
    out = out or output_path(spark, "quiz_answers")
    return write_table(number_attempts(answers(spark, data_dir)), f"{out}/table")


def eventual_success(log: DataFrame) -> DataFrame:
    """Per question type: distinct (user, quiz) pairs and those with at least
    one right answer."""
    pairs = log.groupBy("question_type", "userid", "quizid").agg(F.max("correct").alias("_best"))
    return pairs.groupBy("question_type").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("_best") == 1).alias("succeeded")).withColumn(
        "rate", F.col("succeeded") / F.col("pairs"))


def quiz_eventual_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of user and quiz pairs with at least one correct attempt, per question type."""
    return eventual_success(load_table(spark, data_dir, "code_answers"))


def top_users(log: DataFrame, keep: int = 10) -> DataFrame:
    """Users ranked by right answers (ties share the lowest rank), every user
    with rank <= ``keep``."""
    per = (log.where(F.col("correct") == 1).groupBy("userid")
           .agg(F.count(F.lit(1)).alias("correct_answers")))
    return top_ranked(per, "correct_answers", keep).select("userid", "correct_answers", "rank")


def quiz_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with the most correct answers, all tied leaders kept."""
    return top_users(answers(spark, data_dir))


def question_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, questions, quizzes, users and right-answer share per question type."""
    log = answers(spark, data_dir)
    return log.groupBy("question_type").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("question_id").alias("questions"),
        F.count_distinct("quizid").alias("quizzes"), F.count_distinct("userid").alias("users"),
        (F.count_if(F.col("correct") == 1) / F.count(F.lit(1))).alias("correct_share"))


def attempts_to_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quiz: pairs solved, mean and largest number of tries up to the
    first right answer, and pairs never solved."""
    tries = (number_attempts(answers(spark, data_dir))
             .groupBy("quizid", "userid", "question_id")
             .agg(F.min(F.when(F.col("correct") == 1, F.col("attempt"))).alias("_tries")))
    return tries.groupBy("quizid").agg(
        F.count("_tries").alias("solved"), F.avg("_tries").alias("mean_tries"),
        F.max("_tries").cast("int").alias("max_tries"),
        F.count_if(F.col("_tries").isNull()).alias("given_up"))


def quiz_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The quiz database questions over the answer log in one report."""
    out = out or output_path(spark, "quiz_report")
    log = write_table(answers(spark, data_dir), f"{out}/answers")
    leaders = top_users(log)
    per_user = log.groupBy("userid").agg(F.count_distinct("quizid").alias("_quizzes"))
    fixed = question_rows([
        ("attempts", log.agg(F.count(F.lit(1)))),
        ("users", log.agg(F.count_distinct("userid"))),
        ("quizzes", log.agg(F.count_distinct("quizid"))),
        ("questions", log.agg(F.count_distinct("question_id"))),
        ("top_user_correct", leaders.agg(F.max("correct_answers"))),
        ("top_user_count", leaders.agg(F.count_if(F.col("rank") == 1))),
        ("mean_attempts_per_user", log.agg(F.try_divide(F.count(F.lit(1)), F.count_distinct("userid")))),
        ("quizzes_per_user", per_user.agg(F.avg("_quizzes"))),
    ])
    rates = eventual_success(log).select(
        F.concat(F.lit("success_rate_type_"), F.col("question_type").cast("string")).alias("question"),
        F.col("rate").cast("double").alias("answer"))
    return write_table(fixed.unionByName(rates), f"{out}/report")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw answer log that state what some jobs return.

QUIZ_EVENTUAL_SUCCESS_SQL = """
SELECT question_type, count(*) AS pairs, count(*) FILTER (WHERE best = 1) AS succeeded,
       count(*) FILTER (WHERE best = 1) / count(*) AS rate
FROM (SELECT question_type, userid, quizid, max(correct) AS best FROM code_answers GROUP BY ALL)
GROUP BY question_type
"""

QUIZ_TOP_USERS_SQL = """
SELECT userid, correct_answers, rank FROM (
    SELECT userid, count(*) AS correct_answers,
           CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
    FROM (SELECT DISTINCT * FROM code_answers) WHERE correct = 1 GROUP BY userid)
WHERE rank <= 10
"""

QUESTION_TYPE_COUNTS_SQL = """
SELECT question_type, count(*) AS attempts, count(DISTINCT question_id) AS questions,
       count(DISTINCT quizid) AS quizzes, count(DISTINCT userid) AS users,
       count(*) FILTER (WHERE correct = 1) / count(*) AS correct_share
FROM (SELECT DISTINCT * FROM code_answers) GROUP BY question_type
"""

ATTEMPTS_TO_SUCCESS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY userid, question_id
                                 ORDER BY answer_time ASC NULLS LAST, correct ASC) AS attempt
    FROM (SELECT DISTINCT * FROM code_answers)
), tries AS (
    SELECT quizid, userid, question_id, min(attempt) FILTER (WHERE correct = 1) AS tries
    FROM numbered GROUP BY ALL)
SELECT quizid, count(tries) AS solved, avg(tries) AS mean_tries, CAST(max(tries) AS INTEGER) AS max_tries,
       count(*) FILTER (WHERE tries IS NULL) AS given_up
FROM tries GROUP BY quizid
"""

INGEST_QUIZ_ANSWERS_SQL = """
SELECT userid, quizid, question_id, question_type, correct, answer_time, attempt,
       coalesce(attempt = min(attempt) FILTER (WHERE correct = 1) OVER (PARTITION BY userid, question_id), false)
           AS first_correct
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY userid, question_id
                                        ORDER BY answer_time ASC NULLS LAST, correct ASC) AS INTEGER) AS attempt
      FROM (SELECT DISTINCT * FROM code_answers))
"""

ORACLE_SQL = {
    "ingest_quiz_answers": INGEST_QUIZ_ANSWERS_SQL,
    "quiz_eventual_success": QUIZ_EVENTUAL_SUCCESS_SQL,
    "quiz_top_users": QUIZ_TOP_USERS_SQL,
    "question_type_counts": QUESTION_TYPE_COUNTS_SQL,
    "attempts_to_success": ATTEMPTS_TO_SUCCESS_SQL,
}
