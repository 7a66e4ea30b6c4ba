"""Streaming jobs: a run stopped part way and resumed from its checkpoint
gives the same table as one run, and both match a batch statement."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.streaming import jobs, sink
from tests.oracle import assert_same


def _split(spark, source, folder, name, order, parts=4):
    """Copy a table as ``parts`` files in ``order``; return the file paths."""
    df = spark.read.parquet(f"{source}/{name}.parquet").repartitionByRange(parts, *order)
    staging = f"{folder}/staging_{name}"
    df.write.mode("overwrite").parquet(staging)
    return sorted(f"{staging}/{f}" for f in os.listdir(staging) if f.endswith(".parquet"))


def _run_in_two_steps(spark, files, folder, name, run, out):
    target = f"{folder}/data/{name}.parquet"
    os.makedirs(target, exist_ok=True)
    half = len(files) // 2
    for f in files[:half]:
        os.link(f, f"{target}/{os.path.basename(f)}")
    run(spark, f"{folder}/data", out, files_per_batch=1)
    for f in files[half:]:
        os.link(f, f"{target}/{os.path.basename(f)}")
    run(spark, f"{folder}/data", out, files_per_batch=1)


DAILY_EXTREMES_SQL = """
WITH kept AS (
    SELECT * FROM read_parquet('{path}')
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


def test_daily_extremes_resume(spark, sf001, scratch):
    files = _split(spark, sf001, scratch, "observations", ["loaded_at"])
    out = f"{scratch}/sink"
    _run_in_two_steps(spark, files, scratch, "observations", jobs.run_daily_extremes, out)
    resumed = [tuple(r) for r in jobs.daily_extremes_table(spark, out).collect()]
    once = [tuple(r) for r in jobs.stream_daily_extremes(spark, sf001, f"{scratch}/once").collect()]
    assert_same(resumed, once)
    expected = duckdb.sql(DAILY_EXTREMES_SQL.format(path=f"{sf001}/observations.parquet")).fetchall()
    assert_same(resumed, expected)
    late = duckdb.sql(f"""SELECT count(*) FROM read_parquet('{sf001}/observations.parquet')
        WHERE loaded_at > CAST(try_strptime(day, '%Y%m%d') AS TIMESTAMP) + INTERVAL 30 DAY""").fetchall()[0][0]
    assert jobs.late_row_count(spark, out) == late


CATEGORY_SQL = """
WITH posts AS (
    SELECT DISTINCT ON (tweet_id) * FROM read_parquet('{path}')
    WHERE regexp_full_match(following, '[0-9]+') AND regexp_full_match(followers, '[0-9]+')
      AND regexp_full_match(updates, '[0-9]+')
    ORDER BY tweet_id, source_file),
timed AS (SELECT account_category, try_strptime(publish_date, '%-m/%-d/%Y %-H:%M') AS p,
                 try_strptime(harvested_date, '%-m/%-d/%Y %-H:%M') AS h FROM posts)
SELECT account_category, CAST(p AS DATE) AS publish_day, count(*) AS posts FROM timed
WHERE p IS NOT NULL AND h IS NOT NULL AND h <= p + INTERVAL 7 DAY GROUP BY 1, 2
"""


def test_category_counts_resume(spark, sf001, scratch):
    files = _split(spark, sf001, scratch, "tweets", ["source_file", "tweet_id"])
    out = f"{scratch}/sink"
    _run_in_two_steps(spark, files, scratch, "tweets", jobs.run_category_counts, out)
    resumed = [tuple(r) for r in jobs.category_counts_table(spark, out).collect()]
    expected = duckdb.sql(CATEGORY_SQL.format(path=f"{sf001}/tweets.parquet")).fetchall()
    assert_same(resumed, expected)


LATEST_SQL = """
WITH rows AS (SELECT DISTINCT * FROM read_parquet('{path}') WHERE answer_time IS NOT NULL)
SELECT userid, question_id, arg_max(quizid, (answer_time, correct)) AS quizid,
       arg_max(question_type, (answer_time, correct)) AS question_type,
       arg_max(correct, (answer_time, correct)) AS correct, max(answer_time) AS answer_time,
       count(*) AS attempts
FROM rows GROUP BY 1, 2
"""


@pytest.mark.parametrize("parts", [1, 3])
def test_latest_answers_resume(spark, sf001, scratch, parts):
    files = _split(spark, sf001, scratch, "code_answers", ["answer_time"], parts=parts + 1)
    out = f"{scratch}/sink"
    _run_in_two_steps(spark, files, scratch, "code_answers", jobs.run_latest_answers, out)
    resumed = [tuple(r) for r in jobs.latest_answers_table(spark, out).collect()]
    expected = duckdb.sql(LATEST_SQL.format(path=f"{sf001}/code_answers.parquet")).fetchall()
    assert_same(resumed, expected)
    assert jobs.latest_answers_table(spark, out).where(F.col("attempts") < 1).count() == 0


def test_merged_batches_hold_every_batch_once(monkeypatch):
    monkeypatch.setattr(sink, "MERGED", 3)
    for last in range(200):
        current = sink.current_batches(range(-1, last + 5), last)
        held = [b for c in current for b in range(c - 3 ** sink.merge_level(c) + 1, c + 1)]
        assert held == list(range(last + 1))
        assert len(current) <= 2 * 5  # two folders of each level


def test_a_merging_sink_keeps_the_result(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(sink, "MERGED", 2)
    files = _split(spark, sf001, scratch, "observations", ["loaded_at"], parts=7)
    out = f"{scratch}/sink"
    _run_in_two_steps(spark, files, scratch, "observations", jobs.run_daily_extremes, out)
    merged = [tuple(r) for r in jobs.daily_extremes_table(spark, out).collect()]
    path = f"{sf001}/observations.parquet"
    assert_same(merged, duckdb.sql(DAILY_EXTREMES_SQL.format(path=path)).fetchall())
    late = duckdb.sql(f"""SELECT count(*) FROM read_parquet('{path}')
        WHERE loaded_at > CAST(try_strptime(day, '%Y%m%d') AS TIMESTAMP) + INTERVAL 30 DAY""").fetchall()[0][0]
    assert jobs.late_row_count(spark, out) == late


def test_a_replayed_merge_replaces_its_folder(spark, scratch, monkeypatch):
    monkeypatch.setattr(sink, "MERGED", 2)

    def total(rows):
        return rows.agg(F.sum("n").alias("n"))
    numbers = [spark.createDataFrame([(10 ** i,)], "n long") for i in range(5)]
    sink.init_parts(spark, scratch, "sums", numbers[0].schema)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):  # batches 1 and 3 merge others and come twice
        sink.write_batch(numbers[batch_id], scratch, batch_id, "sums", total)
    rows = sink.read_parts(spark, scratch, "sums", numbers[0].schema).collect()
    assert sorted(r.n for r in rows) == [1111, 10000]
