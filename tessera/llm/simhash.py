"""Near duplicates by SimHash fingerprints, compared bit plane by bit plane.

Fingerprints within the radius agree on some of the segments they are cut
into, so they meet in a bucket of those segments. In a bucket they are
compared with bit-sliced counters: plane b holds bit b of 64 fingerprints in
one machine word, a few word operations update 64 distances at once, and a
word is abandoned when all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.text import column_function, documents, join_groups, rows_to_keep, staged, utf8

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
BUCKET = 1024  # fingerprints in a bucket beyond which it is divided further
SLICE = 1 << 16  # shingles whose bits are counted at once
PAIRS_AT_ONCE = 1 << 18  # linked pairs merged at once


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of UTF-8 text as a signed 64-bit integer: bit b is set when
    more than half of the word shingles' hashes have it. A text with fewer
    words is one shingle; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[b" ".join(words)]]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), SEED) for s in zip(*parts)), dtype="<u8", count=len(parts[-1]))
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), SLICE):
        part = hashes[start:start + SLICE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def segment_masks(bits: int, radius: int, segments: int) -> list[int]:
    """Masks over ``bits``, each leaving out ``radius`` of the segments that
    the bits are cut into. Two numbers within the radius agree under at least
    one of them."""
    cells: list[int] = [0] * segments
    seen = 0
    for bit in range(64):
        if bits >> bit & 1:
            cells[seen * segments // bits.bit_count()] |= 1 << bit
            seen += 1
    return [sum(kept) for kept in combinations(cells, segments - radius)]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _planes(prints: np.ndarray) -> np.ndarray:
    """Row b has bit b of every fingerprint, 64 to a word, and a spare word."""
    words = -(-len(prints) // 64) + 1
    bits = np.zeros((words * 64, 8), dtype=np.uint8)
    bits[:len(prints)] = prints.astype("<i8").view(np.uint8).reshape(-1, 8)
    across = np.ascontiguousarray(np.unpackbits(bits, axis=1, bitorder="little").T)
    return np.packbits(across, axis=1, bitorder="little").view("<u8")


def _lanes(flags: np.ndarray, words: int) -> np.ndarray:
    padded = np.zeros(words * 64, dtype=bool)
    padded[:len(flags)] = flags
    return np.packbits(padded, bitorder="little").view("<u8")


def close_pairs(bucket: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs within ``radius`` bits in the same bucket, for
    rows sorted by bucket. Step s compares every row with the one s rows on."""
    planes = _planes(prints)
    size, counter_bits = len(prints), max(1, radius.bit_length())
    for step in range(1, size):
        same = bucket[:-step] == bucket[step:]
        if not same.any():
            return
        live = _lanes(same, planes.shape[1])
        at = np.flatnonzero(live)
        live = live[at]
        far, shift = divmod(step, 64)
        # The counters start so that the first distance beyond the radius overflows.
        start = (1 << counter_bits) - 1 - radius
        counters = [np.full(len(at), -(start >> k & 1) & (1 << 64) - 1, dtype="<u8") for k in range(counter_bits)]
        for plane in range(BITS):
            other = planes[plane, at + far] >> np.uint64(shift)
            if shift:
                other |= planes[plane, at + far + 1] << np.uint64(64 - shift)
            carry = planes[plane, at] ^ other
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            live &= ~carry
            if plane % 8 == 7:  # go on only with words that have a pair in reach
                left = live != 0
                if not left.all():
                    at, live, counters = at[left], live[left], [c[left] for c in counters]
                if not len(at):
                    break
        if len(at):
            lanes = np.unpackbits(live.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            word, lane = np.nonzero(lanes)
            first = at[word] * 64 + lane
            yield first, first + step


def _local_roots(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The first row that each row is linked to, directly or over others. Pairs
    are merged into the roots a bounded number at a time: among near copies of
    one text, almost all rows of a bucket are pairs."""
    root, waiting, count = np.arange(size), [], 0

    def merge() -> None:
        nonlocal root
        a, b = (np.concatenate(side) for side in zip((np.arange(size), root), *waiting))
        while True:
            least = np.minimum(root[a], root[b])
            new = root.copy()
            np.minimum.at(new, a, least)
            np.minimum.at(new, b, least)
            new = new[new]
            if (new == root).all():
                return
            root = new

    for pair in pairs:
        waiting.append(pair)
        count += len(pair[0])
        if count > PAIRS_AT_ONCE:
            merge()
            waiting, count = [], 0
    if waiting:
        merge()
    return root


def _links(radius: int):
    """Compare the fingerprints of each bucket; rows come sorted by bucket."""
    def links_of(rows: pa.Table) -> pa.RecordBatch:
        prints = rows["fingerprint"].to_numpy()
        keys = np.stack([rows[c].to_numpy() for c in ("mask", "bucket", "submask", "subbucket")])
        bucket = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])
        root = _local_roots(len(prints), close_pairs(bucket, prints, radius))
        linked = np.flatnonzero(root != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            last = np.ones(rows.num_rows, dtype=bool)  # the last bucket may go on in the next batch
            for c in ("mask", "bucket", "submask", "subbucket"):
                last &= rows[c].to_numpy() == rows[c][-1].as_py()
            cut = int(np.argmax(last))
            rest = rows.slice(cut)
            if cut:
                yield links_of(rows.slice(0, cut))
        if rest is not None:
            yield links_of(rest)

    return run


def linked_fingerprints(prints: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET) -> DataFrame:
    """Links between the distinct fingerprints of ``prints``: enough pairs
    within ``radius`` bits to connect all that any such pairs connect.

    Buckets with more than ``bucket_limit`` fingerprints are divided by
    segments of the bits that the bucket leaves open, which bounds a bucket at
    4,096 fingerprints for radius 2, however many near copies a text has.
    """
    everything = (1 << BITS) - 1
    masks = segment_masks(everything, radius, radius + 2)
    each = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(n).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bucket"))
        for n, m in enumerate(masks)])).alias("k")).select("fingerprint", "k.*")
    sizes = each.groupBy("mask", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = each.join(sizes, ["mask", "bucket"])

    def subkeys(mask: int):
        finer = segment_masks(everything & ~mask, radius, radius + 4)
        return F.array(*[F.struct(F.lit(n).alias("submask"),
                                  F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("subbucket"))
                         for n, m in enumerate(finer)])

    finer = F.array(F.struct(F.lit(-1).alias("submask"), F.lit(0).cast("long").alias("subbucket")))
    for n, mask in enumerate(masks):
        finer = F.when((F.col("size") > bucket_limit) & (F.col("mask") == n), subkeys(mask)).otherwise(finer)
    keys = ["mask", "bucket", "submask", "subbucket"]
    rows = shared.select("fingerprint", "mask", "bucket", F.explode(finer).alias("k")).select(
        "mask", "bucket", "k.*", "fingerprint")
    return (rows.repartition(*keys).sortWithinPartitions(*keys, "fingerprint")
            .mapInArrow(_links(radius), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                          mark: str | None = None) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed 64-bit integer) and
    ``component_id``, the smallest doc_id that links of at most ``radius``
    differing bits reach, for every row of ``docs``.

    Null and empty texts have fingerprint 0 and link like any other. Rows with
    equal texts are always in one group; a null doc_id names a group only when
    the group has no other. ``mark`` names a further column to carry along.
    """
    simhash = column_function(lambda: lambda text: fingerprint(text, shingle_words), "long")
    more = [mark] if mark else []
    marks = staged(docs.select("doc_id", *more, simhash(utf8(F.col("text"))).alias("fingerprint")), "fingerprints")
    prints = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("size"))
    roots = components(linked_fingerprints(prints, radius)).withColumnRenamed("node", "fingerprint")
    linked = roots.join(prints, "fingerprint")
    first = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(first, "root").select("fingerprint", "component_id")
    groups = staged(prints.join(named, "fingerprint", "left").select(
        "fingerprint", "size", F.coalesce("component_id", "first_id").alias("component_id")), "fingerprint-groups")
    return join_groups(marks, groups, "fingerprint", "size").select("doc_id", *more, "fingerprint", "component_id")


def group_heads(docs: DataFrame) -> DataFrame:
    """The row with the smallest doc_id (null last) of each group of near
    duplicates, with the columns of ``docs``."""
    groups = near_duplicate_groups(docs.select("doc_id", "text", F.xxhash64("text").alias("mark")), mark="mark")
    heads = groups.groupBy("component_id").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "mark")).alias("head"))
    heads = staged(heads.select(F.col("component_id").alias("group"), "head"), "group-heads")
    return rows_to_keep(docs, groups.join(heads, F.col("component_id").eqNullSafe(F.col("group"))).select(
        "doc_id", "mark", (F.col("doc_id").eqNullSafe(F.col("head.doc_id"))
                           & (F.col("mark") == F.col("head.mark"))).alias("kept")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and group near duplicates."""
    groups = near_duplicate_groups(documents(spark, data_dir, "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
