"""Session set-up, table loading and output locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job in this library: adaptive execution re-plans
# joins and coalesces small shuffles at run time, skew-join splitting handles
# hot keys, and UTC keeps timestamp arithmetic free of daylight-saving gaps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def load_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one input table stored as Parquet under ``data_dir``, with a
    declared schema when one is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a location every executor can reach, so it is
    read from the session. Only when it is unset (a local run or a test) is a
    fresh local folder made and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output under the shared root.

    Each call returns a new location, so a rerun never reads a half-written
    result of an earlier run and nothing has to be removed first.
    """
    return f"{shared_root(spark)}/tessera/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from disk.

    Reading the written table back cuts the lineage: later steps start from
    the files instead of recomputing the plan that produced them. The schema is
    given, as an empty partitioned table has no file to take it from.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)
