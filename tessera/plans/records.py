"""Weather readings over time: the versions in which each was delivered, the
faults that physics shows, and how much warmer the years became.

All jobs read ``observations`` (one row per delivered reading, values in tenths
of a degree C or of a millimetre).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import parse_yyyymmdd
from tessera.operators.core import latest_per_key
from tessera.operators.panel import year_effects
from tessera.plans.weather import OBSERVATION_SCHEMA, READING_KEY, day_pairs, readings
from tessera.session import load_table, output_path, write_table

# The coldest and hottest air ever measured, and the most rain in a day.
POSSIBLE_VALUES = {"TMAX": (-894, 577), "TMIN": (-894, 577), "TAVG": (-894, 577), "TOBS": (-894, 577),
                   "PRCP": (0, 18250)}
SPIKE = 250


def reading_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every version of each reading with the time in which it held, so that a
    report can be repeated as of any moment. Written, and read back.

    A delivery that repeats the value and flag before it starts no new version.
    Days stay text, as a reading without a valid day has versions too. All steps
    share one shuffle by reading.
    """
    delivered = load_table(spark, data_dir, "observations", OBSERVATION_SCHEMA).select(
        *READING_KEY, "loaded_at", "obs_value", "q_flag")
    arrived = latest_per_key(delivered.repartition(*READING_KEY), [*READING_KEY, "loaded_at"], ["obs_value", "q_flag"])
    in_order = Window.partitionBy(*READING_KEY).orderBy("loaded_at")
    state = F.struct("obs_value", "q_flag")
    versions = arrived.withColumn("_new", ~state.eqNullSafe(F.lag(state).over(in_order))).where("_new")
    history = versions.select(
        *READING_KEY, F.row_number().over(in_order).alias("version"), F.col("obs_value").alias("value"), "q_flag",
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_order).alias("valid_to"))
    return write_table(history, out or output_path(spark, "reading-history"))


def readings_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The readings that held at ``moment``, from a table of versions."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (moment < F.col("valid_to"))))


def checked_readings(observations: DataFrame) -> DataFrame:
    """The last delivery of each reading with a valid day, flagged or not, and
    whether it fails each physical check (never null).

    Readings are compared with others as delivered, even if those fail. The
    windows hold the readings of one station, which the calendar bounds, and
    share one shuffle.
    """
    date = parse_yyyymmdd(F.col("day"))
    last = latest_per_key(observations.where(date.isNotNull()), READING_KEY, ["loaded_at", "obs_value"], ["q_flag"])
    last = last.select("station_id", date.alias("day"), "obs_type", F.col("obs_value").alias("value"), "q_flag")
    kind, value = F.col("obs_type"), F.col("value")
    impossible = F.lit(False)
    for name, (low, high) in POSSIBLE_VALUES.items():
        impossible = impossible | ((kind == name) & ((value < low) | (value > high)))

    same_day = Window.partitionBy("station_id", "day")
    high, low = (F.max(F.when(kind == name, value)).over(same_day) for name in ("TMAX", "TMIN"))

    series = Window.partitionBy("station_id", "obs_type").orderBy("day")
    reading = F.struct("day", "value")
    before, after = F.lag(reading).over(series), F.lead(reading).over(series)
    adjacent = (before["day"] == F.date_sub("day", 1)) & (after["day"] == F.date_add("day", 1))
    peak = F.least(value - before["value"], value - after["value"]) >= SPIKE
    dip = F.least(before["value"] - value, after["value"] - value) >= SPIKE

    temperature = kind.isin("TMAX", "TMIN")
    checks = {"out_of_range": impossible, "out_of_order": temperature & (high < low),
              "spike": temperature & adjacent & (peak | dip)}
    return last.repartition("station_id").select(
        "*", *[F.coalesce(failed, F.lit(False)).alias(name) for name, failed in checks.items()])


def reading_quality_checks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Readings that fail a physical check or carry a quality flag, to set the
    two beside each other.

    All readings are written, parted by ``accepted``: true for those that pass
    every check and have no flag, false for the others and for rows without a
    valid day, which keep it as ``day_text``.
    """
    observations = load_table(spark, data_dir, "observations", OBSERVATION_SCHEMA)
    checked = checked_readings(observations)
    faulty = F.col("out_of_range") | F.col("out_of_order") | F.col("spike") | F.col("q_flag").isNotNull()
    undated = observations.where(parse_yyyymmdd(F.col("day")).isNull()).select(
        "station_id", F.col("day").alias("day_text"), "obs_type", F.col("obs_value").alias("value"), "q_flag",
        F.lit(False).alias("accepted"))
    parted = checked.withColumn("accepted", ~faulty).unionByName(undated, allowMissingColumns=True)
    table = write_table(parted, out or output_path(spark, "checked-readings"), partition_by=["accepted"])
    return table.where(~F.col("accepted") & F.col("day").isNotNull()).select(*checked.columns)


def station_adjusted_warming(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer each year was than the first, in degrees C.

    Stations open and close, and report in some seasons only, so plain yearly
    means drift with them. Here each day's midpoint is a level of its station
    and calendar month plus an effect of its year, fitted by least squares. A
    year that no chain of shared stations and months joins to the first has no
    effect (null).
    """
    days = day_pairs(readings(spark, data_dir, ["TMAX", "TMIN"])).select(
        "station_id", F.month("day").alias("month"), F.year("day").alias("year"),
        ((F.col("tmax") + F.col("tmin")) / 20).alias("midpoint"))
    groups, effects = year_effects(days, ["station_id", "month"], "year", "midpoint", output_path(spark, "station-months"))
    counts = groups.select("station_id", F.inline("years")).groupBy("year").agg(
        F.count_distinct("station_id").alias("stations"), F.sum("n").alias("station_days"))
    return counts.join(effects, "year", "left").select(
        "year", "stations", "station_days", F.col("effect").alias("warming_celsius"))


READING_HISTORY_SQL = """
WITH delivery AS (
  SELECT station_id, day, obs_type, loaded_at, obs_value, q_flag FROM observations
  QUALIFY row_number() OVER (PARTITION BY station_id, day, obs_type, loaded_at
                             ORDER BY obs_value DESC, q_flag DESC NULLS LAST) = 1),
compared AS (
  SELECT *, row_number() OVER w AS nth, lag(obs_value) OVER w AS old_value, lag(q_flag) OVER w AS old_flag
  FROM delivery WINDOW w AS (PARTITION BY station_id, day, obs_type ORDER BY loaded_at)),
changed AS (
  SELECT * FROM compared
  WHERE nth = 1 OR obs_value IS DISTINCT FROM old_value OR q_flag IS DISTINCT FROM old_flag)
SELECT station_id, day, obs_type, CAST(row_number() OVER w AS INT) AS version, obs_value AS value, q_flag,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY station_id, day, obs_type ORDER BY loaded_at)
"""

READING_QUALITY_CHECKS_SQL = """
WITH reading AS (
  SELECT station_id, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS day, obs_type, obs_value AS value, q_flag
  FROM observations WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, day, obs_type
                             ORDER BY loaded_at DESC, obs_value DESC, q_flag DESC NULLS LAST) = 1),
checked AS (
  SELECT r.*,
    (r.obs_type IN ('TMAX', 'TMIN', 'TAVG', 'TOBS') AND (r.value < -894 OR r.value > 577))
      OR (r.obs_type = 'PRCP' AND (r.value < 0 OR r.value > 18250)) AS out_of_range,
    coalesce((r.obs_type = 'TMAX' AND r.value < o.value) OR (r.obs_type = 'TMIN' AND r.value > o.value), false)
      AS out_of_order,
    coalesce(r.obs_type IN ('TMAX', 'TMIN')
      AND ((r.value - b.value >= 250 AND r.value - a.value >= 250)
        OR (b.value - r.value >= 250 AND a.value - r.value >= 250)), false) AS spike
  FROM reading r
  LEFT JOIN reading o ON o.station_id = r.station_id AND o.day = r.day
    AND o.obs_type = CASE r.obs_type WHEN 'TMAX' THEN 'TMIN' WHEN 'TMIN' THEN 'TMAX' END
  LEFT JOIN reading b ON b.station_id = r.station_id AND b.obs_type = r.obs_type AND b.day = r.day - 1
  LEFT JOIN reading a ON a.station_id = r.station_id AND a.obs_type = r.obs_type AND a.day = r.day + 1)
SELECT station_id, day, obs_type, value, q_flag, out_of_range, out_of_order, spike FROM checked
WHERE out_of_range OR out_of_order OR spike OR q_flag IS NOT NULL
"""

ORACLE_SQL = {
    "reading_history": READING_HISTORY_SQL,
    "reading_quality_checks": READING_QUALITY_CHECKS_SQL,
}
