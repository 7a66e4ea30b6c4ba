"""Write small invented tables as Parquet folders shaped like the inputs."""

from __future__ import annotations

import datetime as dt

OBS_SCHEMA = ("station_id string, day string, obs_type string, obs_value double, m_flag string, "
              "q_flag string, s_flag string, obs_time string, source_file string, loaded_at timestamp_ntz")
ANSWER_SCHEMA = ("userid long, quizid long, question_id long, question_type int, correct int, "
                 "answer_time timestamp_ntz")
TWEET_COLUMNS = ("tweet_id", "source_file", "external_author_id", "author", "content", "region", "language",
                 "publish_date", "harvested_date", "following", "followers", "updates", "post_type",
                 "account_type", "retweet", "account_category", "article_url")


def write(spark, folder: str, tables: dict) -> str:
    """``tables`` maps a table name to (rows, DDL schema)."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def ts(day: str, hours: float = 12.0) -> dt.datetime:
    base = dt.datetime.strptime(day, "%Y%m%d")
    return base + dt.timedelta(hours=hours)


def obs(station, day, kind, value, arrived_hours=12.0, q=None, source=None):
    """One delivered reading (made up for the tests)."""
    return (station, day, kind, value, None, q, "X", None, source or f"{day[:4]}.csv", ts(day, arrived_hours))


def station_line(sid, lat, lon, elev, state, name, tail=""):
    """A fixed-width station record (made up for the tests)."""
    line = f"{sid:<11} {lat:>8.4f} {lon:>9.4f} {elev:>6.1f} {state:<2} {name:<30}"
    return (line + tail).rstrip()
