"""Web archives (WARC files) as a Spark data source, and a writer for them.

``read_archives`` plans whole files as partitions. Of each record, the headers
are parsed first. Filters on the columns that come from them, such as
``record_type`` and ``target_uri``, are pushed down and decided there, and the
content of an unwanted record is passed over without being decoded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import operator
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    LessThan,
    LessThanOrEqual,
    Not,
    StringContains,
    StringEndsWith,
    StringStartsWith,
)

from tessera.llm.text import join_groups, staged

PARTITION_BYTES = 128 << 20  # small files share a partition up to this size
BATCH_BYTES = 8 << 20  # payloads handed on at once
END = "\r\n\r\n"  # of a record, and of a block of headers

# Columns that are known from a record's headers alone.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "date": "warc-date",
           "target_uri": "warc-target-uri", "content_type": "content-type", "refers_to": "warc-refers-to",
           "payload_digest": "warc-payload-digest"}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, intact boolean, payload binary"
ARROW = pa.schema([(name, pa.string()) for name in HEADERS]
                  + [("payload_bytes", pa.int64()), ("intact", pa.bool_()), ("payload", pa.binary())])

COMPARISONS: dict[type[Filter], Callable[[str, str], bool]] = {
    EqualTo: operator.eq, GreaterThan: operator.gt, GreaterThanOrEqual: operator.ge, LessThan: operator.lt,
    LessThanOrEqual: operator.le, In: lambda text, values: text in values, StringStartsWith: str.startswith,
    StringEndsWith: str.endswith, StringContains: operator.contains}


def decidable(condition: Filter) -> bool:
    """Whether headers alone can decide a filter."""
    if isinstance(condition, Not):
        return decidable(condition.child)
    known = len(condition.attribute) == 1 and condition.attribute[0] in HEADERS
    if isinstance(condition, In):
        return known and None not in condition.value
    return known and type(condition) in (*COMPARISONS, EqualNullSafe, IsNull, IsNotNull)


def holds(condition: Filter, record: dict[str, str | None]) -> bool | None:
    """A filter's value for a record, null where SQL has null."""
    if isinstance(condition, Not):
        inner = holds(condition.child, record)
        return None if inner is None else not inner
    value = record[condition.attribute[0]]
    if isinstance(condition, IsNull):
        return value is None
    if isinstance(condition, IsNotNull):
        return value is not None
    if isinstance(condition, EqualNullSafe):
        return value == condition.value
    return None if value is None else COMPARISONS[type(condition)](value, condition.value)


def _header_block(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Headers by lower-case name up to the next empty line, and their length
    in bytes. An indented line continues the one before."""
    headers: dict[str, str] = {}
    name, size = None, 0
    while True:
        line = stream.readline()
        size += len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            return headers, size
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            name = name.strip().lower()
            headers[name] = value.strip()


def sha1_label(payload: bytes) -> str:
    """A payload's digest as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def records(stream: BinaryIO, conditions: list[Filter], payloads: bool = True) -> Iterator[dict]:
    """The records of an archive for which all ``conditions`` hold."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        headers, _ = _header_block(stream)
        length = int(headers["content-length"])
        record = {column: headers.get(name) for column, name in HEADERS.items()}
        if not all(holds(c, record) for c in conditions):
            stream.seek(length, io.SEEK_CUR)
            continue
        size: int | None = length
        if (record["content_type"] or "").startswith("application/http"):
            http, head = _header_block(stream)
            length -= head
            size = length
            if record["record_type"] == "revisit":  # it has the headers of the response, but not its payload
                size = int(http["content-length"]) if "content-length" in http else None
        record |= {"payload_bytes": size, "intact": None, "payload": None}
        if payloads and record["record_type"] != "revisit":
            record["payload"] = payload = stream.read(length)
            if len(payload) < length:
                raise ValueError(f"record {record['record_id']} is cut off")
            if (record["payload_digest"] or "").startswith("sha1:"):
                record["intact"] = record["payload_digest"] == sha1_label(payload)
        else:
            stream.seek(length, io.SEEK_CUR)
        yield record


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""
    paths: list[str]


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.conditions: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            if decidable(condition):
                self.conditions.append(condition)
            else:
                yield condition

    def partitions(self) -> list[Files]:
        system, path = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(path)
        if found.type == fs.FileType.Directory:
            files = [f for f in system.get_file_info(fs.FileSelector(path, recursive=True))
                     if f.is_file and f.size and not f.base_name.startswith(("_", "."))]
        elif found.is_file:
            files = [found]
        else:
            raise FileNotFoundError(self.path)
        parts: list[Files] = []
        room = 0
        for file in sorted(files, key=lambda f: (-f.size, f.path)):
            if file.size > room:
                parts.append(Files([]))
                room = PARTITION_BYTES
            parts[-1].paths.append(file.path)
            room -= file.size
        return parts or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with io.BufferedReader(system.open_input_file(path), 1 << 20) as file:
                stream = gzip.GzipFile(fileobj=file) if file.peek(2)[:2] == b"\x1f\x8b" else file
                try:
                    for record in records(stream, self.conditions, self.payloads):
                        rows.append(record)
                        size += 200 + len(record["payload"] or b"")
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=ARROW)
                            rows, size = [], 0
                except (ValueError, KeyError, EOFError) as error:
                    raise ValueError(f"{path} is no whole archive: {error}") from error
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW)


class ArchiveSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("payloads", "true").lower() == "true")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of an archive, or of all archives in a folder, plain or
    gzipped. ``path`` may be any location that pyarrow's file systems reach.

    A header that a record lacks is null. ``payload_bytes`` is the length of
    the full payload, also of a revisit, which holds none itself; ``intact``
    says whether a payload fits its SHA-1 digest, null if either is missing.
    Without ``payloads``, no payload is read. Empty archives have no rows; one
    that is cut off or is something else stops the job. A file is read by one
    task, a record at a time. Turns on filter pushdown to Python data sources
    for the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    location = path if "://" in path or path.startswith("file:") else f"file://{path}"
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(location)


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of UTF-8 text in base 32: 40 bits at a time, eight digits."""
    digest = F.sha1(payload.cast("binary"))
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with ``digest`` and ``first_id``, the
    page that each repeats: of pages with equal content of at least
    ``least_bytes`` bytes, the one with the largest page_id is archived and the
    others refer to it. ``first_id`` is null for a page that repeats none.

    Null content counts as empty. Rows that share the largest page_id are all
    archived; rows without a page_id repeat a row that has one.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), sha1_base32(html).alias("digest"))
    groups = staged(rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("largest"), F.count("*").alias("size")).where("size > 1"), "page-groups")
    joined = join_groups(rows, groups, "digest", "size", "left")
    repeats = F.col("largest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("largest"))
    return joined.select("page_id", "url", "html", "digest", F.when(repeats, F.col("largest")).alias("first_id"))


def page_urn(page_id: Column) -> Column:
    """A page's record id."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def page_of(urn: Column) -> Column:
    """The page_id in a record id."""
    return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def write_archives(pages: DataFrame, path: str, date: Column | None = None, compression: str = "none") -> None:
    """Write pages (page_id, url, html, digest, first_id) as WARC 1.1 files,
    one for each partition: a response for each page, or a revisit without
    content for one that repeats another.

    Spark's text writer does it, with the end of a record as line end. So a
    file is there whole or not at all, also when an executor is lost.
    """
    stamp = F.date_format(F.current_timestamp() if date is None else date, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    revisit = F.col("first_id").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    headers = F.concat_ws(  # leaves out nulls
        "\r\n", F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), page_urn(F.col("page_id"))), F.concat(F.lit("WARC-Date: "), stamp),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), page_urn(F.col("first_id")))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    pages.select(F.concat(headers, F.lit(END), block).alias("value")).write.text(
        path, lineSep=END, compression=compression)
