"""Distributed readers for row-oriented text files.

Every reader here is a Spark scan followed by column expressions, so a file
set of any size is split across tasks and no line passes through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
BROADCAST_FILES = 100_000  # files up to which one row for each of them is broadcast


def fixed_width_columns(line: Column, fields: Sequence[tuple[str, int, int]]) -> dict[str, Column]:
    """Slice ``(name, start, length)`` fields (1-based) out of a text column.

    A field is trimmed; a field beyond the end of a short line is empty, and
    an empty field is NULL.
    """
    out = {}
    for name, start, length in fields:
        text = F.trim(F.substring(line, start, length))
        out[name] = F.when(text != "", text)
    return out


def is_number(text: Column) -> Column:
    """True when ``text`` is a plain decimal number such as -12.5."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def read_with_banner(spark: SparkSession, path: str, skip: int, sep: str = ",") -> DataFrame:
    """Read delimited files that start with ``skip`` banner lines, then a header.

    Exactly the first ``skip + 1`` lines of each file are set aside, by
    position: a data line equal to a banner line is kept. Text scans split a
    file into byte blocks; the banner lies in the block that starts at byte 0,
    whose rows keep file order, so the first ids of that block per file are
    the banner and the header. The header names the columns; every value is
    returned as written, unquoted.
    """
    lines = (spark.read.text(path)
             .select(F.col("value"),
                     F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_id")))
    firsts = (lines.where(F.col("_block") == 0)
              .groupBy("_file").agg(F.min("_id").alias("_first")))
    if len(lines.inputFiles()) <= BROADCAST_FILES:  # one short row per file
        firsts = F.broadcast(firsts)
    positioned = (lines.join(firsts, "_file", "left")
                  .withColumn("_line", F.when(F.col("_block") == 0, F.col("_id") - F.col("_first"))))
    header_text = (positioned.where(F.col("_line") == skip)
                   .select("value").limit(1).collect())
    if not header_text:
        raise ValueError(f"no header line after {skip} banner lines in {path}")
    names = _split_header(header_text[0][0], sep)
    schema = ", ".join(f"`{n}` STRING" for n in names)
    body = positioned.where(F.col("_line").isNull() | (F.col("_line") > skip))
    parsed = body.select(F.from_csv("value", schema, {"sep": sep}).alias("_r"))
    return parsed.select(*[F.col("_r")[n].alias(n) for n in names])


def _split_header(header: str, sep: str) -> list[str]:
    import csv
    return next(csv.reader([header], delimiter=sep))


def read_numeric_table(spark: SparkSession, path: str, sep: str = "\t",
                       fill: float = 0.0) -> DataFrame:
    """Read a headerless file of unknown width as doubles named c0, c1, ...

    The width is the largest number of cells on any line (one number comes
    back to the driver); cells that are not numbers, and missing cells, get
    ``fill``.
    """
    cells = spark.read.text(path).select(F.split("value", re.escape(sep)).alias("_c"))
    width = cells.agg(F.max(F.size("_c"))).collect()[0][0] or 0
    return cells.select(*[
        F.coalesce(F.get("_c", i).try_cast("double"), F.lit(float(fill))).alias(f"c{i}")
        for i in range(width)])


def read_ragged(spark: SparkSession, path: str, names: Sequence[str],
                types: Sequence[str], overflow: int, sep: str = ",") -> DataFrame:
    """Read unquoted delimited rows whose one free-text field may hold ``sep``.

    ``names`` gives the declared width; ``overflow`` is the 1-based position
    of the free-text field. Fields before it are taken from the left, fields
    after it from the right, and the pieces in between are joined back with
    ``sep``.
    """
    width = len(names)
    after = width - overflow
    parts = spark.read.text(path).select(F.split("value", re.escape(sep), -1).alias("_p"))
    n = F.size("_p")
    cols = []
    for i, (name, dtype) in enumerate(zip(names, types), start=1):
        if i < overflow:
            value = F.get("_p", i - 1)
        elif i == overflow:
            value = F.array_join(F.slice("_p", overflow, n - after - overflow + 1), sep)
        else:
            value = F.get("_p", n - (width - i) - 1)
        cols.append(value.try_cast(dtype).alias(name) if dtype != "string" else value.alias(name))
    return parts.select(*cols)


def read_file_set(spark: SparkSession, path: str, schema: StructType,
                  tag_name: str, tag_pattern: str, tag_type: str = "int",
                  sep: str = ",", tag_from: str = "file_name") -> DataFrame:
    """Read many headerless delimited files in one scan with a declared schema.

    Each row is tagged with a value taken by the first group of
    ``tag_pattern`` from its file's name (``tag_from="file_name"``) or full
    path (``"file_path"``, for files kept in one folder per value). Missing
    trailing fields and empty fields are NULL.
    """
    rows = (spark.read.schema(schema).option("sep", sep).option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", "true").csv(path))
    tag = F.regexp_extract(F.col(f"_metadata.{tag_from}"), tag_pattern, 1)
    return rows.select(F.when(tag != "", tag).try_cast(tag_type).alias(tag_name), *schema.names)


def read_typed(spark: SparkSession, path: str, schema: str, separator: str = "\t") -> DataFrame:
    """Delimited text with a header line under a declared schema. Names and
    types apply by position, whatever the header says; a field that does not
    fit its type stops the job."""
    return spark.read.csv(path, schema=schema, sep=separator, header=True, enforceSchema=True, mode="FAILFAST",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_header_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Comma-separated text with a header line: every column as text, named by
    the header. Quoted fields may hold commas and quotes.

    With ``line_breaks`` they may hold line breaks too. Spark then can't cut a
    file at line ends, so one task reads each file whole: deliver such text in
    many files."""
    return spark.read.csv(path, header=True, inferSchema=False, multiLine=line_breaks, escape='"')
