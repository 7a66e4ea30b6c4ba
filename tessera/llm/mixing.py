"""Mixing sources to target weights in fixed-length blocks.

The words of a source, document after document, are cut into blocks of equal
length. Each output shard draws how many blocks it takes from each source. The
n-th block that the shards take from a source is found through a pseudorandom
permutation of the source's block numbers, so the mix is scattered over the
source without shuffling it, and blocks are joined to documents by number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text import WORD, column_function, documents, staged

WEIGHTS = (5, 2, 1)  # of the sources in code point order, again and again
SHARE = 1.5  # words in the mix for each word in the input
MOST_PASSES = 2  # a source is taken this many times at most
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
SHARD_GROUPS = 1000  # groups of shards that are drawn on the driver, at most
CHUNK_ROWS = 1000  # documents laid end to end in one go
SEED = 17


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_passes: float = MOST_PASSES) -> dict[str | None, float]:
    """Words to take from each source. Weights go to the sources in code point
    order, null last. A source stops at ``most_passes`` times its size, and
    the others share the excess by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    free = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets = share * sum(sizes.values()), {}
    while free:
        total = sum(free.values())
        full = [s for s, w in free.items() if left * w / total > most_passes * sizes[s]]
        if not full:
            return targets | {s: left * w / total for s, w in free.items()}
        for s in full:
            targets[s] = float(most_passes * sizes[s])
            left -= targets[s]
            del free[s]
    return targets


def shard_draws(slots: list[int], shard_blocks: int, seed: int | tuple[int, ...]) -> Iterator[np.ndarray]:
    """How many blocks each output shard takes from each source: multinomial
    draws by what the sources still have to give, so all of it is given."""
    rng, left = np.random.default_rng(seed), np.array(slots, dtype=np.int64)
    while left.sum():
        drawn, wanted = np.zeros_like(left), min(shard_blocks, int(left.sum()))
        while wanted:
            more = np.minimum(rng.multinomial(wanted, left / left.sum()), left)
            drawn, left, wanted = drawn + more, left - more, wanted - int(more.sum())
        yield drawn


def _split_group(shard_blocks: int, group_shards: int, seed: int) -> Callable[[dict], list[dict]]:
    """Shares the blocks of a group of shards out to its shards."""
    def split(group: dict) -> list[dict]:
        given, out = list(group["given"]), []
        for nth, drawn in enumerate(shard_draws(group["drawn"], shard_blocks, (seed, group["number"]))):
            for i in np.flatnonzero(drawn).tolist():
                stop = given[i] + int(drawn[i])
                out.append({"shard": group["number"] * group_shards + nth, "number": i, "begin": given[i], "stop": stop})
                given[i] = stop
        return out
    return split


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Each index in the pseudorandom permutation of range(size) that ``key``
    names: a Feistel network, repeated while it leads out of the range."""
    half = np.array([(max(int(n) - 1, 1).bit_length() + 1) // 2 for n in size], dtype=np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        low, bits, keys = mask[todo], half[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> bits, out[todo] & low
        for turn in range(6):
            mixed = (right + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15) ^ keys * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(29)) & low
        out[todo] = left << bits | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _permuted_column(index: Column, size: Column, key: Column) -> Column:
    def run(index: pa.Array, size: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))
    return F.arrow_udf(run, "long")(index, size, key)


def _numbered(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``doc_id``, ``mark`` and ``copy``, which tell any two rows apart, before
    further columns."""
    marked = docs.select("doc_id", F.xxhash64("text").alias("mark"), "source", *columns)
    return marked.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id", "mark").orderBy("source")))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most_passes: float = MOST_PASSES, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
                seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Lay out ``docs`` (doc_id, text, source) and choose what the mix takes.

    Returns the layout, one row per document (doc_id, mark, copy, source,
    size, start, source_size, target), and the takes: the words [first, last)
    of a document that one ``slot`` of an output ``shard`` takes in ``turn``,
    the number of times its source has been gone through before. Null and empty
    texts have size 0 and are never taken; null is a source like any other.
    Only one row per source reaches the driver, where up to ``SHARD_GROUPS``
    groups of shards are drawn.
    """
    spark = docs.sparkSession
    sized = staged(_numbered(docs, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                             .alias("size")), "document-sizes")
    chunks = sized.count() // CHUNK_ROWS + 1
    sized = sized.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "mark"), F.lit(chunks)))
    # Lengths are summed up within small chunks of a source and then over its chunks.
    totals = sized.groupBy("source", "chunk").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("chunk")
    totals = staged(totals.withColumn("before", F.sum("words").over(upto) - F.col("words")), "chunk-sizes")
    sizes = {r.source: r.words for r in totals.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    targets = source_targets(sizes, weights, share, most_passes)

    names, slots, plan = list(sizes), [], []
    for name in names:
        size, target = sizes[name], round(targets[name])
        passes, rest = divmod(target, size) if size else (0, 0)
        blocks = math.ceil(size / block_words)
        slots.append(passes * blocks + math.ceil(rest / block_words))
        plan.append((name, size, float(targets[name]), size // block_words, blocks, passes, rest))
    sources = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(plan)],
        "number int, name string, source_size long, target double, whole long, blocks long, passes long, rest long")
    # The driver draws for groups of shards, whose number is bounded, and tasks for the shards of a group.
    group_shards = max(1, math.ceil(sum(slots) / shard_blocks / SHARD_GROUPS))
    given, groups = np.zeros(len(names), dtype=np.int64), []
    for number, drawn in enumerate(shard_draws(slots, shard_blocks * group_shards, seed)):
        groups.append(((number, given.tolist(), drawn.tolist()),))
        given = given + drawn

    groups = spark.createDataFrame(groups, "g struct<number:long,given:array<long>,drawn:array<long>>")
    shards = column_function(lambda: _split_group(shard_blocks, group_shards, seed),
                             "array<struct<shard:long,number:int,begin:long,stop:long>>")
    drawn = groups.select(shards("g").alias("shards")).select(F.inline("shards"))
    slot = drawn.select("shard", "number", F.explode(F.sequence("begin", F.col("stop") - 1)).alias("slot")).join(
        sources, "number").withColumn("turn", F.expr("slot div blocks")).withColumn("nth", F.expr("slot % blocks"))
    # A last short block is not permuted: each pass over a source ends with it.
    block = F.when(F.col("nth") < F.col("whole"), _permuted_column(
        F.least("nth", F.greatest(F.col("whole") - 1, F.lit(0))), F.greatest("whole", F.lit(1)),
        F.xxhash64("number", "turn", F.lit(seed)))).otherwise(F.col("nth"))
    length = F.when(F.col("turn") < F.col("passes"), F.lit(block_words)).otherwise(
        F.least(F.lit(block_words), F.col("rest") - F.col("nth") * block_words))
    taken = slot.select("shard", "slot", "turn", F.col("name").alias("from_source"), block.alias("block"),
                        length.alias("length"))

    inner = Window.partitionBy("source", "chunk").orderBy("doc_id", "mark", "copy").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(inner), F.lit(0))).alias("d").join(
        totals.alias("c"), F.expr("d.source <=> c.source and d.chunk = c.chunk")).join(
        sources, F.expr("d.source <=> name")).select(
        "doc_id", "mark", "copy", "d.source", "size", (F.col("before") + F.col("inside")).alias("start"),
        "source_size", "target")
    placed = staged(placed, "document-places")
    pieces = placed.where("size > 0").select("*", F.explode(F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("piece"))
    takes = pieces.join(taken, F.expr("source <=> from_source and piece = block")).select(
        "doc_id", "mark", "copy", "size", "shard", "slot", "turn",
        F.greatest(F.lit(0), F.col("piece") * block_words - F.col("start")).alias("first"),
        F.least("size", F.col("piece") * block_words + F.col("length") - F.col("start")).alias("last"))
    return placed, takes.where("first < last")


def mixed_shards(docs: DataFrame) -> DataFrame:
    """``place`` (shard and slot) and the columns of ``docs``: one row for each pass
    over a source and shard that takes words of a document, with those words as
    its text. They stand at the first slot of the shard that has some of them."""
    _, takes = mixing_plan(docs)
    spans = staged(takes.groupBy("doc_id", "mark", "copy", "turn", "shard", "size").agg(
        F.sum(F.col("last") - F.col("first")).alias("words"), F.min("slot").alias("slot"),
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans")).select(
        F.struct("doc_id", "mark", "copy").alias("key"), "shard", "slot",
        F.when(F.col("words") < F.col("size"), F.col("spans")).alias("spans")), "mixed-spans")
    rows = _numbered(docs, F.struct(*[docs[c] for c in docs.columns]).alias("row")).select(
        F.struct("doc_id", "mark", "copy").alias("key"), "row")
    chosen = rows.alias("r").join(spans.alias("s"), F.expr(
        "r.key.mark = s.key.mark and r.key.copy = s.key.copy and r.key.doc_id <=> s.key.doc_id"))
    part = column_function(lambda: lambda x: x and cut_words(x["text"], x["spans"]), "string")(
        F.when(F.col("spans").isNotNull(), F.struct(F.col("row.text").cast("binary").alias("text"), "spans")))
    cut = chosen.select("row", "shard", "slot", part.alias("part"))
    text = F.coalesce("part", F.col("row.text"))
    new = {"text": text, "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)
           if "n_chars" in docs.columns else None}
    return cut.select(F.struct("shard", "slot").alias("place"),
                      *[(new[c] if c in new else F.col("row").getField(c)).alias(c) for c in docs.columns])


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents, with the columns of ``docs``, shard by shard and
    slot by slot: written to files, they keep that order."""
    placed = mixed_shards(docs)
    return placed.repartitionByRange("place").sortWithinPartitions("place").drop("place")


def cut_words(text: bytes, spans: list[dict[str, int]]) -> str:
    """The words of the spans as they stand in the text; a line ends between
    words that were apart."""
    words, parts, end = text.split(), [], None
    whole = b" ".join(words)
    at = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
    for span in spans:
        if span["first"] == end:
            parts[-1] += b" " + whole[at[span["first"]]:at[span["last"]] - 1]
        else:
            parts.append(whole[at[span["first"]]:at[span["last"]] - 1])
        end = span["last"]
    return b"\n".join(parts).decode()


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and for which of its
    shards."""
    placed, takes = mixing_plan(documents(spark, data_dir, "doc_id", "text", "source"))
    taken = takes.groupBy("doc_id", "mark", "copy").agg(
        F.sum(F.col("last") - F.col("first")).alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards"))
    both = placed.alias("d").join(taken.alias("t"), F.expr(
        "d.doc_id <=> t.doc_id and d.mark = t.mark and d.copy = t.copy"), "left")
    return both.select("d.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                       F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards"))
