"""From raw documents to training tokens.

Five stages, each a function of (spark, docs, data_dir) over all documents
that the stage before it kept: quality rules, exact deduplication, near
deduplication, mixing of the sources, and encoding. Each stage's result is
written as Parquet and read again by the next one, so a stage that fails is
the only one to run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import bpe, exact, mixing, quality, simhash
from tessera.llm.text import documents, rows_to_keep, staged


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of all that are equal but for white space."""
    return rows_to_keep(docs, exact.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.group_heads(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents, or parts of them, that the mix takes, as often as it
    takes them."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, packed as little-endian 32-bit
    integers, with their number and digests."""
    return bpe.token_digests(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
