"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers say which characters a token spans. Where no character takes
several tokens, these spans are exact. Elsewhere they are coarse: a byte-level
tokenizer may cut within a character, and one with pieces spells a character
that it lacks as single bytes. The bytes that such tokens decode to refine the
spans. Where tokens of both end at the same byte, the text is cut into groups,
and the two tokens that end there are linked.

Words come again and again, so a worker aligns each distinct one once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string
from tokenizers import Tokenizer

from tessera.llm.text import column_function, documents, staged

GROUP_CHARS = 1 << 18  # texts encoded together
KNOWN_SEGMENTS = 400_000  # aligned segments that a task remembers
SEGMENTS_TOGETHER = 100  # segments encoded as one text
LONG_SEGMENT = 100  # characters of a segment that is not remembered
BLANK_AFTER_SPACE = re.compile(r"\s ")
# Between a Latin or Cyrillic letter or a digit and ASCII punctuation or a new line.
WORD_END = re.compile(r"(?<=[A-Za-z0-9\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481])(?=[!-/:-@\[-^`{-~\n])")
WORD = " a"  # stands before what follows a word
SEGMENT_START = re.compile(r"(?<=\S)(?= )")
LINKS_PIECE = 2048  # bytes of a document's links that are counted as one row
SIDE = 32  # a link is the first tokenizer's id, shifted by so many bits, and the second's


class Alignment(NamedTuple):
    """The aligned tokens of texts laid end to end."""
    a: np.ndarray  # token ids
    b: np.ndarray
    a_stops: np.ndarray  # the position after each group's tokens
    b_stops: np.ndarray
    ends: np.ndarray  # the byte after each group
    groups: np.ndarray  # groups up to the end of each text

    def packed(self) -> list[bytes]:
        """Each text's tokens as 32-bit integers, a group's ids of B after its
        ids of A. The lowest bit marks the last token of a group's side, the
        next one the side B."""
        a, b = self.a << 2, self.b << 2 | 2
        a[self.a_stops - 1] |= 1
        b[self.b_stops - 1] |= 1
        out = np.empty(len(a) + len(b), dtype="<u4")
        a_before, b_before = np.append(0, self.a_stops), np.append(0, self.b_stops)
        out[np.arange(len(a)) + np.repeat(b_before[:-1], np.diff(a_before))] = a
        out[np.arange(len(b)) + np.repeat(self.a_stops, np.diff(b_before))] = b
        tokens, stops = out.tobytes(), ((a_before + b_before)[self.groups] * 4).tolist()
        return [tokens[i:j] for i, j in zip([0, *stops], stops)]


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    itself if printable, or the next one free from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_ends(spans: np.ndarray, sizes: np.ndarray, offsets: np.ndarray, last_is_exact: bool) -> np.ndarray:
    """Where each token ends in bytes.

    spans: the character after each token; sizes: bytes that it decodes to;
    offsets: the byte at which each character starts. Of tokens with one span
    end, the last or the first is exact, and the decoded bytes lead from it to
    the others.
    """
    ends = offsets[spans]
    shared = spans[1:] == spans[:-1]
    if shared.any():
        first, last = np.append(True, ~shared), np.append(~shared, True)
        anchor = np.flatnonzero(last if last_is_exact else first)[np.cumsum(first) - 1]
        total = np.cumsum(sizes)
        ends = ends[anchor] + total - total[anchor]
    return ends


class Aligner:
    """Aligns a byte-level tokenizer (A) with one of pieces and byte fallback
    (B), given as the contents of their files. B puts a blank before a text, so
    A is given one too."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        stands_for = byte_characters()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(stands_for[c] for c in token) if all(c in stands_for for c in token) else b""
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.vocab_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        if any(" " in token.lstrip(b" ").decode("utf-8", "replace") for token in self.b_bytes):
            raise ValueError("a piece has a blank after another character")
        in_text = self.a_bytes + [t for i, t in enumerate(self.b_bytes) if not (self.b.is_control(i) or self.b.is_unknown(i))]
        self.ends_words = not any(WORD_END.search(token.decode("utf-8", "replace")) for token in in_text)

    def align(self, texts: list[str]) -> Alignment | None:
        """The alignment of texts that each start with a blank, or none if
        either side's tokens do not decode to the texts.

        No token reaches from a character into a blank after it, so texts are
        encoded together up to one that ends with a blank itself.
        """
        runs, begin = [], 0
        for i, text in enumerate(texts, 1):
            if i - begin == SEGMENTS_TOGETHER or i == len(texts) or text[-1].isspace():
                runs.append("".join(texts[begin:i]))
                begin = i
        first = self.a.encode_batch(runs, add_special_tokens=False)
        second = self.b.encode([r[1:] for r in runs], return_type="offset_mapping", num_threads=1)
        joined = "".join(texts)
        whole = joined.encode()
        a_ids, b_ids = [x.ids for x in first], [x["ids"] for x in second]
        a, b = list(chain.from_iterable(a_ids)), list(chain.from_iterable(b_ids))
        if (b"".join(map(self.a_bytes.__getitem__, a)) != whole
                or b"".join(map(self.b_bytes.__getitem__, b)) != whole):
            return None
        a_counts, b_counts = (np.fromiter(map(len, ids), np.int64, len(runs)) for ids in (a_ids, b_ids))
        starts = np.append(0, np.cumsum(np.fromiter(map(len, runs), np.int64, len(runs)))[:-1])
        stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))  # in characters

        def span_ends(spans: Iterator[tuple[int, int]], count: int) -> np.ndarray:
            return np.fromiter(map(itemgetter(1), spans), np.int64, count)

        a_ends = span_ends(chain.from_iterable(x.offsets for x in first), len(a)) + np.repeat(starts, a_counts)
        b_ends = span_ends(chain.from_iterable(x["offsets"] for x in second), len(b)) + np.repeat(
            starts + 1, b_counts)  # its spans leave out the blank
        a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        if len(whole) > len(joined):
            offsets = np.append(np.flatnonzero((np.frombuffer(whole, dtype=np.uint8) & 0xC0) != 0x80), len(whole))
            a_ends = byte_ends(a_ends, self.a_sizes[a], offsets, last_is_exact=True)
            b_ends = byte_ends(b_ends, self.b_sizes[b], offsets, last_is_exact=False)
            stops = offsets[stops]
        places = np.zeros(len(whole) + 1, dtype=bool)
        places[a_ends] = True
        b_stops = np.flatnonzero(places[b_ends])
        ends = b_ends[b_stops]
        a_stops = np.searchsorted(a_ends, ends)
        return Alignment(a, b, a_stops + 1, b_stops + 1, ends,
                         np.searchsorted(ends, stops, side="right"))

    def segments(self, text: str) -> list[str]:
        """A text, with a blank before it, cut before blanks that follow another
        character. Neither tokenizer has tokens across such a place, so a
        segment has the same tokens in any text."""
        if BLANK_AFTER_SPACE.search(text) or text[:1].isspace():
            parts = SEGMENT_START.split(" " + text)
        else:
            parts = [" " + part for part in text.split(" ")]
        if len(parts) > 1 and parts[-1] == " ":  # a last blank is no text of its own
            parts[-2:] = [parts[-2] + " "]
        return parts

    def word_end(self, segment: str) -> int:
        """Where a segment's first word ends, if other characters follow it and
        no token reaches across; 0 otherwise."""
        place = WORD_END.search(segment) if self.ends_words else None
        return place.start() if place else 0


@lru_cache(maxsize=1)
def aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """One aligner per Python worker, shared by the tasks it runs."""
    return Aligner(byte_level, pieces)


def each_alignment(byte_level: bytes, pieces: bytes, start: Callable[[Aligner], Callable[[bytes], dict]],
                   fields: str) -> Callable[[Column], Column]:
    """A function from a text column to what the function that ``start`` returns
    makes of a text's packed tokens, none for a text that is empty or not
    aligned. Segments met lately are remembered, up to a bounded number; a
    bounded number of characters is encoded at a time."""
    kind = _parse_datatype_string(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        both, arrow = aligner(byte_level, pieces), to_arrow_type(kind)
        of_text = start(both)
        known: dict[str, bytes | None] = {}
        older: dict[str, bytes | None] = {}

        def learn(new: list[str]) -> None:
            aligned = both.align(new)
            if aligned is not None:
                known.update(zip(new, aligned.packed()))
            elif len(new) == 1:
                known[new[0]] = None
            else:
                learn(new[:len(new) // 2])
                learn(new[len(new) // 2:])

        def learn_words(new: list[str]) -> None:
            """Words come with many endings, so both are aligned on their own."""
            split = {s: (s[:end], WORD + s[end:]) for s in new if (end := both.word_end(s))}
            wanted = {WORD, *chain.from_iterable(split.values()), *(s for s in new if s not in split)}
            known.update((s, older[s]) for s in wanted if s in older)
            if unknown := [s for s in wanted if s not in known]:
                learn(unknown)
            before = len(known[WORD])
            for s, (word, ending) in split.items():
                first, rest = known[word], known[ending]
                known[s] = None if first is None or rest is None else first + rest[before:]

        def results(texts: list[str]) -> pa.Array:
            nonlocal known, older
            cut = [both.segments(t) if t else [] for t in texts]
            if len(known) > KNOWN_SEGMENTS // 2:
                known, older = {}, known
            missing = {s for parts in cut for s in parts if s not in known}
            known.update((s, older[s]) for s in missing if s in older)
            new = [s for s in missing if s not in older]
            if new:
                learn_words(new)
            out = []
            for parts in cut:
                found = list(map(known.__getitem__, parts))
                out.append(of_text(b"" if None in found else b"".join(found)))
            for s in new:
                if len(s) > LONG_SEGMENT:
                    del known[s]
            return pa.array(out, type=arrow)

        for batch in batches:
            group: list[str] = []
            chars = 0
            for value in batch:
                text = value.as_py() or ""
                if group and chars + len(text) > GROUP_CHARS:
                    yield results(group)
                    group, chars = [], 0
                group.append(text)
                chars += len(text)
            yield results(group)

    return F.arrow_udf(run, kind).asNondeterministic()


def aligned_spans(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """``doc_id`` and ``groups`` of each document: the byte after each group,
    counted from the blank before the text, and the ids of both sides."""
    def start(both: Aligner) -> Callable[[bytes], dict]:
        def of_text(packed: bytes) -> dict:
            tokens = np.frombuffer(packed, dtype="<u4")
            ids, on_b = tokens >> 2, tokens & 2 > 0
            stops = np.cumsum(np.where(on_b, both.b_sizes[np.where(on_b, ids, 0)], 0))
            sides = np.flatnonzero(tokens & 1) + 1  # the place after each side of each group
            parts = np.split(ids, sides)
            return {"groups": [{"stop": stop, "a": a, "b": b}
                               for stop, a, b in zip(stops[sides[1::2] - 1].tolist(), parts[::2], parts[1::2])]}
        return of_text

    column = each_alignment(byte_level, pieces, start,
                            "struct<groups:array<struct<stop:int,a:array<int>,b:array<int>>>>")
    return docs.select("doc_id", column("text").alias("x")).select("doc_id", "x.groups")


def linked_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Per document: its numbers of tokens and groups, a digest of the groups,
    and the ``links`` as packed 64-bit integers."""
    def start(both: Aligner) -> Callable[[bytes], dict]:
        # Each packed token as text: its id, and what stands after it.
        names = [f"{i}{mark}" for i in range(max(len(both.a_bytes), len(both.b_bytes))) for mark in ",|,;"]

        def of_text(packed: bytes) -> dict:
            if not packed:
                return {"n_a": 0, "n_b": 0, "n_groups": 0, "groups_sha256": "", "links": b""}
            tokens = np.frombuffer(packed, dtype="<u4")
            n_b = np.count_nonzero(tokens & 2)
            last = tokens[tokens & 1 > 0].astype("<i8") >> 2  # by turns of A and B
            groups = "".join(map(names.__getitem__, tokens.tolist()))[:-1]
            return {"n_a": len(tokens) - n_b, "n_b": n_b, "n_groups": len(last) // 2,
                    "groups_sha256": hashlib.sha256(groups.encode()).hexdigest(),
                    "links": (last[::2] << SIDE | last[1::2]).tobytes()}
        return of_text

    column = each_alignment(byte_level, pieces, start,
                            "struct<n_a:long,n_b:long,n_groups:long,groups_sha256:string,links:binary>")
    return docs.select("doc_id", column("text").alias("x")).select("doc_id", "x.*")


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = np.frombuffer(b"".join(batch["links"].to_pylist()), dtype="<i8")
        pairs, counts = np.unique(links, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["link", "count"])


def link_pieces(linked: DataFrame) -> DataFrame:
    """The links of all documents in short pieces. Spark hands rows to Python by
    number, so a batch of these takes little memory however long texts are."""
    return linked.where("links <> x''").select(F.explode(F.expr(
        f"transform(sequence(1, octet_length(links), {LINKS_PIECE}), i -> substring(links, i, {LINKS_PIECE}))")).alias("links"))


def link_counts(linked: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``count``: how many links of all documents hold two ids.

    Of two tokens that end together, one is the end of the other. So there are
    at most as many pairs as the vocabularies have such tokens, a few for each
    token, however large the corpus is.
    """
    counts = link_pieces(linked).mapInArrow(_count_links, "link long, count long").groupBy("link").agg(
        F.sum("count").alias("count"))
    return counts.select(F.shiftright("link", SIDE).cast("int").alias("a"),
                         F.col("link").bitwiseAND((1 << SIDE) - 1).cast("int").alias("b"), "count")


def link_strength(counts: DataFrame) -> Callable[[Column], Column]:
    """A function from packed links to ``n_best``, how many of them are the
    most frequent of their id on side B, and ``count_sum``, the sum of their
    counts. The table of counts is bounded by the vocabularies."""
    rows = counts.toPandas()
    pairs = rows["a"].to_numpy(dtype=np.int64) << SIDE | rows["b"].to_numpy(dtype=np.int64)
    order = np.argsort(pairs)
    pairs, count = pairs[order], rows["count"].to_numpy(dtype=np.int64)[order]
    best = (rows["count"] == rows.groupby("b")["count"].transform("max")).to_numpy(dtype=bool)[order]

    def strength(links: bytes) -> dict:
        at = np.searchsorted(pairs, np.frombuffer(links, dtype="<i8"))
        return {"n_best": int(best[at].sum()), "count_sum": int(count[at].sum())}
    return column_function(lambda: strength, "struct<n_best:long,count_sum:long>")


def read_tokenizers(folder: str) -> tuple[bytes, bytes]:
    """The files of both tokenizers. They travel with the task's code."""
    with open(f"{folder}/byte_bpe_50k.json", "rb") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return json.dumps(json.load(a), ensure_ascii=False).encode(), b.read()


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of every document, and weigh its links by the corpus.
    Null and empty texts, and those that a tokenizer changes, have none."""
    files = read_tokenizers(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    linked = staged(linked_tokens(documents(spark, data_dir, "doc_id", "text"), *files), "token-links")
    strength = link_strength(link_counts(linked))
    return linked.withColumn("s", strength("links")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.expr("octet_length(links) div 8").alias("n_links"), "s.n_best",
        "s.count_sum", "groups_sha256")
