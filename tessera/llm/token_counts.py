"""Token totals of a changing corpus, kept up by signed changes.

Inserting a document adds its tokens to the totals of its source, language and
tokenizer version, deleting it subtracts them, and a revised count does both.
Each batch of changes is summed up and added under its own id, and committing
it again, as after a failed run, changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe
from tessera.llm.text import documents
from tessera.session import output_path

KEYS = ("source", "lang", "tokenizer")
SCHEMA = ("source string, lang string, tokenizer string, documents long, tokens long, "
          "batch string, version long, attempt string, parts long")


def inserted(counted: DataFrame) -> DataFrame:
    """Changes that enter documents (source, lang, tokenizer, n_tokens)."""
    return counted.select(*KEYS, "n_tokens", F.lit(1).alias("sign"))


def deleted(counted: DataFrame) -> DataFrame:
    """Changes that take documents out again."""
    return counted.select(*KEYS, "n_tokens", F.lit(-1).alias("sign"))


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace counts, as after an edit or for a new tokenizer."""
    return deleted(old).unionByName(inserted(new))


class TokenTotals:
    """Totals in ``path``, a folder that every executor reaches.

    Each commit writes the new totals as a version of their own, together with
    the ids of all batches in them. So reading them costs the same however many
    batches there were, and a batch counts once: one that is in the totals is
    passed over, also if it comes again with other changes. Commits must not
    run side by side.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], SCHEMA).write.mode("append").parquet(path)

    def _latest(self) -> tuple[int, DataFrame]:
        """The last version that is whole. Each row says how many rows its
        attempt has, so a broken-off attempt is seen and ignored."""
        rows = self.spark.read.schema(SCHEMA).parquet(self.path)
        whole = rows.groupBy("version", "attempt").agg(F.count("*").alias("found"), F.max("parts").alias("parts")).where(
            "found = parts").orderBy(F.desc("version"), "attempt").first()
        if whole is None:
            return 0, rows.where("false")
        return whole.version, rows.where((F.col("version") == whole.version) & (F.col("attempt") == whole.attempt))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes, unless it is in the totals already. Null
        keys form groups of their own, and a null count is no tokens."""
        version, now = self._latest()
        batches = now.where("batch is not null")
        if not batches.where(F.col("batch") == batch).isEmpty():
            return False
        sums = changes.groupBy(*KEYS).agg(
            F.sum("sign").cast("long").alias("documents"),
            F.sum(F.coalesce("n_tokens", F.lit(0)) * F.col("sign")).cast("long").alias("tokens"))
        totals = _added(now.where("batch is null").select(*sums.columns).unionByName(sums))
        entry = self.spark.createDataFrame([(batch,)], "batch string")
        rows = totals.unionByName(batches.select("batch").unionByName(entry), allowMissingColumns=True).persist()
        rows.withColumns({"version": F.lit(version + 1).cast("long"), "attempt": F.lit(uuid.uuid4().hex),
                          "parts": F.lit(rows.count())}).write.mode("append").parquet(self.path)
        rows.unpersist()
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version.
        Groups that are empty again have no row."""
        return self._latest()[1].where("batch is null").select(*KEYS, "documents", "tokens")


def _added(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents <> 0 or tokens <> 0")


def count_tokens(docs: DataFrame, rank_file: bytes, tokenizer: str) -> DataFrame:
    """``docs`` (doc_id, text, source, lang) with their number of tokens in a
    tokenizer version."""
    ids = bpe.encoder(rank_file)("text")
    return docs.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), ids.alias("ids")).select(
        "doc_id", *KEYS, F.expr("octet_length(ids) div 4").alias("n_tokens"))


def document_token_totals(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Totals after committing every document as one batch."""
    name = "byte_bpe_50k"
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))
    totals = TokenTotals(spark, output_path(spark, "token-totals"))
    totals.commit("documents", inserted(count_tokens(documents(spark, data_dir), ranks, name)))
    return totals.totals()
