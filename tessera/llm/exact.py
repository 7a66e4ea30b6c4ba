"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New texts are found by a
sort-merge anti-join against it, which reads the index bucket by bucket
without shuffling it, and are then appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import BLANK, documents, staged
from tessera.session import output_path


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANK + "+", "").cast("binary"), 256))


class DigestIndex:
    """Digests of the texts seen so far, and the document that stays for each.

    The index lives in ``path``, a folder that every executor reaches, and can
    be opened again later with the same number of buckets. ``id_type`` is the
    type of the document ids.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int, id_type: str = "bigint"):
        self.spark, self.buckets = spark, buckets
        self.table = f"text_digests_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, keep_row BIGINT) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def add(self, docs: DataFrame) -> DataFrame:
        """Enter the texts of ``docs`` and judge each row.

        Of equal texts, the row with the most code points stays, then the one
        with the smallest doc_id (null last), then any one of rows that are
        equal in both. A text that the index already had keeps its earlier
        document, which is kept whenever it comes again, whatever comes with it.
        So adding the same rows again, as after a failed run, gives the same
        verdicts. Returns one row per row of ``docs``: doc_id,
        keep_id, group_size (equal texts in ``docs``), kept, digest and mark,
        a hash that tells rows with one doc_id apart.
        """
        marks = staged(docs.select(
            "doc_id", text_digest(F.col("text")).alias("digest"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("size"),
            F.xxhash64("text").alias("mark")).withColumn("row", F.monotonically_increasing_id()), "text-marks")
        best = F.min(F.struct((-F.col("size")).alias("size"), F.isnull("doc_id").alias("no_id"), "doc_id", "row"))
        groups = marks.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
        groups = staged(groups.select("digest", "group_size", F.col("best.doc_id").alias("keep_id"),
                                      F.col("best.row").alias("keep_row")), "text-groups")
        new = groups.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")
        new.select("digest", "keep_id", "keep_row").repartition(self.buckets, "digest").sortWithinPartitions(
            "digest").write.insertInto(self.table)
        index = self.spark.table(self.table).select("digest", F.col("keep_id").alias("stays")).hint("merge")
        judged = staged(groups.join(index, "digest"), "text-judged")
        # Where an earlier document stays, its row in this batch is kept, if it came again.
        earlier = judged.where(~F.col("stays").eqNullSafe(F.col("keep_id"))).select(F.col("digest").alias("known"), "stays")
        again = marks.join(earlier, (F.col("digest") == F.col("known")) & F.col("doc_id").eqNullSafe(F.col("stays"))).groupBy(
            "digest").agg(F.min(F.struct((-F.col("size")).alias("size"), "row"))["row"].alias("again_row"))
        row = F.when(F.col("stays").eqNullSafe(F.col("keep_id")), F.col("keep_row")).otherwise(F.col("again_row"))
        # Written, so that the join below shuffles both sides and can split a digest that very many rows have.
        verdicts = staged(judged.join(again, "digest", "left").select("digest", "group_size", "stays", row.alias("keep_row")),
                          "text-verdicts")
        return marks.join(verdicts, "digest").select(
            "doc_id", F.col("stays").alias("keep_id"), "group_size",
            (F.col("row").eqNullSafe(F.col("keep_row"))).alias("kept"),
            "digest", "mark")


def exact_duplicates(docs: DataFrame, path: str | None = None, buckets: int | None = None) -> DataFrame:
    """Verdicts of ``docs`` against the index in ``path``, or against a new
    one. One bucket per shuffle partition is the default size."""
    spark = docs.sparkSession
    index = DigestIndex(spark, path or output_path(spark, "digest-index"),
                        buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
                        docs.schema["doc_id"].dataType.simpleString())
    return index.add(docs)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays of all with its text."""
    return exact_duplicates(documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
