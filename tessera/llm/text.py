"""Shared helpers of the corpus operators: words, Python functions over text
columns, and tables staged in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string

from tessera.session import load_table, output_path, write_table

# Words are runs of anything but ASCII white space. On UTF-8 bytes that is
# what ``bytes.split()`` gives, so Python code splits the encoded text.
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

ROWS_AT_ONCE = 500
FREQUENT = 1000  # a key that holds over one in this many rows is frequent


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table, or some of its columns."""
    table = load_table(spark, data_dir, "documents")
    return table.select(*columns) if columns else table


def utf8(text: Column) -> Column:
    """A text column as UTF-8 bytes, null as no bytes."""
    return F.coalesce(text, F.lit("")).cast("binary")


def column_function(start: Callable[[], Callable[[Any], Any]], returns: str) -> Callable[..., Column]:
    """A Spark function of one column that runs Python on each value.

    ``start`` runs once per task and returns the function of a value, so that
    models are set up once. The result counts as non-deterministic: the
    optimizer then never evaluates it twice for one row.
    """
    kind: DataType = _parse_datatype_string(returns)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        value_of, arrow = start(), to_arrow_type(kind)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):  # long results are handed on in parts
                yield pa.array([value_of(x.as_py()) for x in batch.slice(first, ROWS_AT_ONCE)], type=arrow)

    return F.arrow_udf(run, kind).asNondeterministic()


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back. Later steps
    start from the files, also when an executor is lost."""
    return write_table(df, output_path(df.sparkSession, name))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row for each ``key`` and in
    ``size`` the number of rows with that key.

    One key may hold a large part of all rows, which a shuffle would bring into
    one task. Fewer than ``FREQUENT`` keys can each hold over one in
    ``FREQUENT`` rows, so these are broadcast, and only the others shuffled.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    often = F.col(size) > total / FREQUENT
    frequent = groups.where(often)
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(F.broadcast(frequent), key).unionByName(others.join(groups.where(~often), key, how))


def rows_to_keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` (doc_id, mark, kept) keeps, with
    their own columns. Rows equal in doc_id and text are one document, of which
    one row stays."""
    kept = verdicts.groupBy("doc_id", "mark").agg(
        F.max("kept").alias("kept"), (F.count("*") > 1).alias("repeats")).where("kept")
    kept = staged(kept.select(F.col("doc_id").alias("kept_id"), F.col("mark").alias("kept_mark"), "repeats"), "kept")

    def matching(part: DataFrame) -> DataFrame:
        return docs.join(part, docs["doc_id"].eqNullSafe(part["kept_id"])
                         & (F.xxhash64(docs["text"]) == part["kept_mark"]), "left_semi")

    single = matching(kept.where("not repeats"))
    repeated = kept.where("repeats")
    if repeated.isEmpty():
        return single
    return single.unionByName(matching(repeated).dropDuplicates(["doc_id", "text"]))
