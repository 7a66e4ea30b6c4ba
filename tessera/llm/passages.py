"""Removing passages that stood in an earlier document.

A passage repeats when a window of 50 consecutive words also starts in a
document with a smaller doc_id. Hashing every window of a corpus would cost
far more than the corpus, so short anchors are hashed first, only at positions
whose remainder by a period is in a difference cover. Whatever the offsets of
two equal windows, the cover has a position at which both documents have an
anchor. Only around anchors that documents share are whole windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import column_function, documents, staged, utf8

WINDOW = 50
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)  # every remainder by 31 is a difference of two of these
FACTOR = 0x9E3779B97F4A7C15
EMPTY = hashlib.sha256(b"").hexdigest()
EMITTED = 1 << 16  # windows handed on at once
SIEVE_WORDS = 1 << 20  # 64-bit words of the sieve that drops anchors no other document has


class WindowHashes:
    """Hashes of any windows of a text, from running sums over its words."""

    def __init__(self, words: list[bytes], seed: int = 0):
        digest = xxhash.xxh3_64_intdigest
        hashes = np.fromiter((digest(w, seed) for w in words), dtype=np.uint64, count=len(words))
        factor = (FACTOR + 2 * seed) % (1 << 64) | 1
        self.back = self._powers(pow(factor, -1, 1 << 64), len(words))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self._powers(factor, len(words)))])

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        out = np.full(max(count, 1), base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out)

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        mixed = (self.sums[starts + length] - self.sums[starts]) * self.back[starts]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed ^ mixed >> np.uint64(29)).view(np.int64)


def anchor_places(words: int, length: int, period: int = PERIOD, cover: tuple[int, ...] = COVER) -> np.ndarray:
    """Where anchors of ``length`` words start in a text, in rising order."""
    rounds = np.arange(0, max(words, 0), period)
    places = (rounds[:, None] + np.array(cover)).ravel()
    return places[places + length <= words]


def _covered(starts: list[int] | np.ndarray, length: int, words: int) -> np.ndarray:
    """Flags of the words inside windows that begin at ``starts``."""
    steps = np.zeros(words + 1, dtype=np.int64)
    begin = np.unique(np.asarray(starts, dtype=np.int64))
    steps[begin] += 1
    np.add.at(steps, begin + length, -1)
    return np.cumsum(steps[:-1]) > 0


def _sketch(window: int) -> Callable[[], Callable[[bytes], dict]]:
    anchor = window - PERIOD + 1

    def sketch(text: bytes) -> dict:
        words = text.split()
        return {"n_words": len(words), "sha256": hashlib.sha256(b" ".join(words)).hexdigest(),
                "anchors": WindowHashes(words).at(anchor_places(len(words), anchor), anchor)
                if len(words) >= window else []}

    return lambda: sketch


def _windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The windows of each text that hold one of its shared anchors."""
    anchor = window - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text, shared in zip(*(batch[c] for c in ("row", "doc_id", "text", "shared"))):
                words = text.as_py().split()
                at = anchor_places(len(words), anchor)[shared.values.to_numpy()]
                starts = np.unique((at[:, None] - np.arange(PERIOD)).ravel())
                starts = starts[(starts >= 0) & (starts + window <= len(words))]
                first, second = (WindowHashes(words, seed).at(starts, window) for seed in (1, 2))
                for i in range(0, len(starts), EMITTED):
                    part = slice(i, i + EMITTED)
                    size = len(starts[part])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first[part]), pa.array(second[part]), pa.repeat(row, size),
                         pa.repeat(doc_id, size), pa.array(starts[part].astype(np.int32))],
                        ["first", "second", "row", "doc_id", "start"])

    return run


def drop_words(text: bytes, starts: list[int], window: int = WINDOW) -> tuple[int, bytes]:
    """The number of words in windows at ``starts``, and the others joined by
    single spaces."""
    words = text.split()
    gone = _covered(starts, window, len(words))
    return int(gone.sum()), b" ".join(w for w, g in zip(words, gone.tolist()) if not g)


def _sieve(anchors: DataFrame) -> np.ndarray:
    """A table of bits in which each anchor sets one. Its size is fixed: beyond
    some 20 million anchors it drops fewer of the others, never one of these."""
    word = F.shiftrightunsigned("anchor", 6).bitwiseAND(SIEVE_WORDS - 1)
    bit = F.expr("shiftleft(1L, int(anchor & 63))")
    rows = anchors.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(SIEVE_WORDS, dtype=np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table


def _sifted(table: np.ndarray) -> Callable[[], Callable[[list[int]], list[dict]]]:
    def sift(anchors: list[int]) -> list[dict]:
        hashes = np.array(anchors, dtype=np.int64)
        bits = table[hashes.view(np.uint64) >> np.uint64(6) & np.uint64(SIEVE_WORDS - 1)]
        nth = np.flatnonzero(bits >> (hashes & 63) & 1)
        return [{"nth": n, "anchor": a} for n, a in zip(nth.tolist(), hashes[nth].tolist())]
    return lambda: sift


def without_repeats(docs: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Find the words of ``docs`` (doc_id, text) inside windows that also start
    in a document with a smaller doc_id.

    Returns two tables. The first has one row per row of ``docs``: doc_id,
    mark (a hash of the text), n_words, sha256 of the words joined by single
    spaces, and copy, true when an earlier document has the same words, so all
    go. The second has the texts of which only a part may go: doc_id, mark,
    ``starts`` of their repeated windows and the text.

    Null and empty texts have no words. A null doc_id is not smaller than any,
    and none is smaller than it. ``window`` has to exceed the period of 31.
    """
    if window <= PERIOD:
        raise ValueError(f"a window needs more than {PERIOD} words")
    anchors = column_function(_sketch(window), "struct<n_words:long,sha256:string,anchors:array<long>>")
    sketch = staged(docs.select("doc_id", F.xxhash64("text").alias("mark"), anchors(utf8(F.col("text"))).alias("s"))
                    .select("doc_id", "mark", "s.*").withColumn("row", F.monotonically_increasing_id()), "anchors")
    earliest = staged(sketch.where(F.col("n_words") >= window).groupBy("sha256").agg(
        F.min("doc_id").alias("earliest"), F.count("*").alias("rows")).where("rows > 1"), "equal-texts")
    known = sketch.select("row", "doc_id", "mark", "n_words", "sha256").join(earliest, "sha256", "left").select(
        "row", "doc_id", "mark", "n_words", "sha256", F.coalesce(F.col("doc_id") > F.col("earliest"), F.lit(False))
        .alias("copy"))
    known = staged(known, "known-texts")

    # Written, as the least ids below are, so that the joins shuffle both sides and can split a very common passage.
    shared = staged(sketch.select("doc_id", F.explode("anchors").alias("anchor")).groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("anchor"), "shared")
    sifted = column_function(_sifted(_sieve(shared)), "array<struct<nth:int,anchor:long>>")
    found = sketch.where("size(anchors) > 0").select("row", sifted("anchors").alias("a")).select(
        "row", F.inline("a")).join(shared, "anchor")
    places = found.groupBy("row").agg(F.collect_list("nth").alias("shared"))
    # Of equal texts, the first stands for all.
    places = staged(places.join(known.where("not copy"), "row").select("row", "doc_id", "mark", "shared"), "places")

    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), utf8(F.col("text")).alias("text"))
    near = places.join(texts, F.expr("doc_id <=> id and mark = hash")).select("row", "doc_id", "text", "shared")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    windows = staged(near.mapInArrow(_windows(window), f"first long, second long, row long, doc_id {id_type}, start int"),
                     "windows")
    least = staged(windows.groupBy("first", "second").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high"), "least-ids")
    repeated = windows.join(least, ["first", "second"]).where("doc_id > low")
    starts = repeated.groupBy("row").agg(F.collect_set("start").alias("starts"))
    parts = staged(starts.join(known, "row").select("doc_id", "mark", "starts").dropDuplicates(["doc_id", "mark"]),
                   "repeated-windows")
    cut = parts.join(texts, F.expr("doc_id <=> id and mark = hash")).select("doc_id", "mark", "starts", "text")
    return known.drop("row"), cut


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    known, parts = without_repeats(documents(spark, data_dir, "doc_id", "text"))

    def rest(x: dict) -> dict:
        removed, kept = drop_words(x["text"], x["starts"])
        return {"n_removed": removed, "sha256": hashlib.sha256(kept).hexdigest()}

    left = parts.select("doc_id", "mark", column_function(
        lambda: rest, "struct<n_removed:long,sha256:string>")(F.struct("text", "starts")).alias("left")).dropDuplicates(
        ["doc_id", "mark"])
    both = known.alias("k").join(left.alias("l"), F.expr("k.doc_id <=> l.doc_id and k.mark = l.mark"), "left")
    return both.select(
        "k.doc_id", "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("left.n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), F.lit(EMPTY)).otherwise(F.coalesce("left.sha256", "k.sha256")).alias("kept_sha256"))
