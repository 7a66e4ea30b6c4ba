"""A keyed sink for Structured Streaming built on plain Parquet folders.

Each micro-batch writes one folder, named by batch id, with overwrite. When a
query restarts from its checkpoint and replays a batch, the replay replaces that
batch's folder, so the sink holds each batch once.

The sink merges itself as it grows. Every ``MERGED`` batches, the folder of the
last one also takes in the rows of those before it, reduced by the table's own
rule (latest row, first copy, ...), and every ``MERGED`` such folders are merged
in the same way. A reader therefore reduces a few merged folders and not the
whole history, and a row is rewritten only as often as the levels grow. Folders
that were merged into a later one are no longer read; whoever owns the sink may
delete them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

MERGED = 8  # batches, or folders of merged batches, that are merged into one


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Read a table folder (or a single Parquet file) as a stream of files.

    A file stream needs a directory or a pattern; the pattern below matches
    the table's own path whether it is one file or a folder of parts.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parq[u]et")


def merge_level(batch_id: int) -> int:
    """How often batches have been merged in the folder of ``batch_id``: it
    holds the last ``MERGED ** level`` batches."""
    level = 0
    while (batch_id + 1) % MERGED ** (level + 1) == 0:
        level += 1
    return level


def current_batches(written: Iterable[int], last: int) -> list[int]:
    """Those of the ``written`` batches up to ``last`` whose folders together
    hold every batch once."""
    current, wanted = [], last
    for batch_id in sorted((b for b in written if 0 <= b <= last), reverse=True):
        if batch_id <= wanted:
            current.append(batch_id)
            wanted = batch_id - MERGED ** merge_level(batch_id)
    return current[::-1]


def write_batch(df: DataFrame, path: str, batch_id: int, part: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write one micro-batch's rows, reduced by ``merge``, to
    ``path/part/batch=<id>``, replacing a replay of the same batch.

    ``merge`` must give the same rows however they are grouped before, as a
    maximum or a sum does.
    """
    since = batch_id - MERGED ** merge_level(batch_id) + 1
    if since < batch_id:
        df = df.unionByName(read_parts(df.sparkSession, path, part, df.schema, since, batch_id - 1))
    merge(df).write.mode("overwrite").parquet(f"{path}/{part}/batch={batch_id}")


def init_parts(spark: SparkSession, path: str, part: str, schema: StructType) -> None:
    """Create ``path/part`` with an empty seed batch, so the table can be read
    even before any micro-batch has written to it."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{part}/batch=-1")


def read_parts(spark: SparkSession, path: str, part: str, schema: StructType,
               since: int = 0, last: int | None = None) -> DataFrame:
    """The rows of all batches written under ``path/part``, or of those from
    ``since`` to ``last``. Rows of merged batches are already reduced."""
    files = spark.read.schema(schema).parquet(f"{path}/{part}").inputFiles()
    written = {int(found[1]) for file in files if (found := re.search(r"/batch=(-?\d+)/[^/]*$", file))}
    current = current_batches(written, max(written) if last is None else last)
    folders = [f"{path}/{part}/batch={b}" for b in (-1, *current) if b == -1 or b >= since]
    return spark.read.schema(schema).parquet(*folders).select(*schema.names)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str) -> StreamingQuery:
    """Process everything available now, batch by batch, then stop.

    The checkpoint records committed batches, so running again after a stop
    continues where the last run ended.
    """
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
