"""Byte-level byte-pair encoding by replaying the merges over many texts.

A group of texts is cut into pieces by the tokenizer's split pattern, and the
pieces not met before are encoded together: an index leads from each pair of
neighbouring tokens to every place where it stands, the pairs are merged in
rank order, and a merge touches only the two pairs beside it. So a piece costs
about its length times a logarithm, also when a text is one endless word.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import column_function, documents

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

GROUP_CHARS = 1 << 19  # texts encoded together
KNOWN_PIECES = 400_000  # encoded pieces a worker remembers before it starts afresh
KNOWN_PAIRS = 200_000  # and pairs of tokens


class MergeReplay:
    """Encodes pieces by the ranks of a byte-level vocabulary, where a token's
    id is its rank."""

    def __init__(self, rank_file: bytes, pattern: str):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        single = [bytes([b]) for b in range(256)]
        self.byte_ids = np.array([self.ranks[b] for b in single])
        self.byte_pairs = np.array([[self.ranks.get(a + b, -1) for b in single] for a in single])
        self.pattern = regex.compile(pattern)
        self.merged: dict[int, int] = {}  # by left << 32 | right
        self.known: dict[str, bytes] = {}

    def _merge(self, left: int, right: int) -> int:
        """The token that two neighbours merge into, or -1."""
        token = self.ranks.get(self.tokens[left] + self.tokens[right], -1)
        if len(self.merged) > KNOWN_PAIRS:
            self.merged.clear()
        self.merged[left << 32 | right] = token
        return token

    def replay(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, packed as little-endian 32-bit integers."""
        if not pieces:
            return []
        symbols = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        size = len(symbols)
        ends = np.cumsum([len(p) for p in pieces])
        ranks = np.full(size, -1)
        ranks[:-1] = self.byte_pairs[symbols[:-1], symbols[1:]]
        ranks[ends - 1] = -1  # no pair spans two pieces
        at = np.flatnonzero(ranks >= 0)
        at = at[np.argsort(ranks[at], kind="stable")]
        order, starts = np.unique(ranks[at], return_index=True)
        places = {rank: part.tolist() for rank, part in zip(order.tolist(), np.split(at, starts[1:]))}
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[ends - 1] = -1
        before[ends[:-1]] = -1
        self._merge_all(ids := self.byte_ids[symbols].tolist(), ranks.tolist(), places, order.tolist(),
                        after.tolist(), before.tolist())
        kept = np.array(ids)
        lengths = np.add.reduceat(kept >= 0, ends - [len(p) for p in pieces]) * 4
        packed, stops = kept[kept >= 0].astype("<u4").tobytes(), np.cumsum(lengths).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]

    def _merge_all(self, ids: list[int], ranks: list[int], places: dict[int, list[int]], order: list[int],
                   after: list[int], before: list[int]) -> None:
        """Merge pairs in place, lowest rank first and from left to right. A
        token that was merged into its left neighbour becomes -1.

        ranks: of the pair that starts at each position; places: the index
        from a rank to positions, where some may be out of date; order: its
        ranks as a heap; after, before: neighbours, -1 beyond a piece.
        """
        merged, merge = self.merged.get, self._merge
        while order:
            rank = heappop(order)
            here = places.pop(rank)
            here.sort()
            hold = -1  # up to here, a merge made a pair that comes first
            for at in here:
                if ranks[at] != rank:
                    continue
                if at < hold:
                    if rank in places:
                        places[rank].append(at)
                    else:
                        places[rank] = [at]
                        heappush(order, rank)
                    continue
                gone = after[at]
                right, left = after[gone], before[at]
                ids[at], ids[gone], ranks[gone], after[at] = rank, -1, -1, right
                if right >= 0:
                    before[right] = at
                    new = merged(rank << 32 | ids[right])
                    ranks[at] = new = merge(rank, ids[right]) if new is None else new
                else:
                    ranks[at] = new = -1
                if left >= 0:
                    other = merged(ids[left] << 32 | rank)
                    ranks[left] = other = merge(ids[left], rank) if other is None else other
                else:
                    other = -1
                for made, start in ((new, at), (other, left)):
                    if made >= 0:
                        if made in places:
                            places[made].append(start)
                        else:
                            places[made] = [start]
                            heappush(order, made)
                        if made < rank:
                            hold = at
                            while after[hold] >= 0:
                                hold = after[hold]
                            hold += 1

    def _pieces(self, text: str) -> Iterator[list[str]]:
        """The matches of the split pattern, a bounded number at a time."""
        if len(text) <= GROUP_CHARS:
            yield self.pattern.findall(text)
        else:
            matches = self.pattern.finditer(text)
            while part := [m[0] for m in islice(matches, GROUP_CHARS // 4)]:
                yield part

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are new. Pieces are forgotten all at once when
        they are too many, which costs time but changes no result."""
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        self.known.update(zip(new, self.replay([p.encode() for p in new])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        if sum(map(len, texts)) > 2 * GROUP_CHARS:
            out = []
            for text in texts:
                parts = []
                for pieces in self._pieces(text):
                    self._learn(set(pieces))
                    parts.append(b"".join(map(self.known.__getitem__, pieces)))
                out.append(b"".join(parts))
            return out
        cut = [self.pattern.findall(text) for text in texts]
        self._learn({piece for pieces in cut for piece in pieces})
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        ids = array("I", packed)
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def merge_replay(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> MergeReplay:
    """One encoder per Python worker, shared by the tasks it runs."""
    return MergeReplay(rank_file, pattern)


def read_ranks(path: str) -> bytes:
    """A rank file as it is. It is read once, where the job is planned, and
    travels with the task's code, so executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def encoder(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A function from a text column to its token ids, packed as little-endian
    unsigned 32-bit integers, the form in which training shards hold them.
    Null and empty texts have no ids. Special tokens are ordinary text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encoded_groups(merge_replay(rank_file, pattern), batches):
            yield pa.array(ids, type=pa.binary())

    return F.arrow_udf(run, "binary").asNondeterministic()


def _encoded_groups(replay: MergeReplay, batches: Iterator[pa.Array]) -> Iterator[list[bytes]]:
    """The packed ids of each text, handed on for a bounded number of
    characters at a time."""
    for batch in batches:
        group: list[str] = []
        chars = 0
        for value in batch:
            text = value.as_py() or ""
            if group and chars + len(text) > GROUP_CHARS:
                yield replay.encode(group)
                group, chars = [], 0
            group.append(text)
            chars += len(text)
        yield replay.encode(group)


def round_trip(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A function from a text column to its packed ``ids`` and
    ``decoded_sha256``, the digest of the bytes decoded from them. One worker
    does both, so the vocabulary is in memory once and decoded texts stay
    there."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        replay = merge_replay(rank_file, pattern)
        for ids in _encoded_groups(replay, batches):
            digests = [hashlib.sha256(replay.decode(packed)).hexdigest() for packed in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, type=pa.binary()), pa.array(digests, type=pa.string())],
                                             ["ids", "decoded_sha256"])

    return F.arrow_udf(run, "struct<ids:binary,decoded_sha256:string>").asNondeterministic()


def decoder(rank_file: bytes) -> Callable[[Column], Column]:
    """A function from packed token ids to the bytes they stand for."""
    return column_function(lambda: lambda ids: merge_replay(rank_file).decode(ids or b""), "binary")


def encode_documents(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` of each document, one row for each row of
    ``docs``, repeated rows and null ids included."""
    return docs.select("doc_id", encoder(rank_file, pattern)("text").alias("ids"))


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document, its number of tokens, digests of its ids and of the text
    decoded from them, and the ids. By the digests, a corpus can be compared
    with another encoder's without moving the ids."""
    coded = docs.select("doc_id", round_trip(rank_file)("text").alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256", "ids")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary and decode it
    again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(documents(spark, data_dir, "doc_id", "text"),
                         read_ranks(f"{folder}/byte_bpe_50k.tiktoken")).drop("ids")
