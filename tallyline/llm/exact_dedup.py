"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest.  New documents are
reduced to one row per digest, the digests that the index already holds are removed by a
sort-merge anti-join that reads the buckets without shuffling them, and the rest is
appended.  Running the same batch again appends nothing and keeps the same rows.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.staging import staged
from tallyline.session import new_run_dir
from tallyline.sources.tables import read_table

# Groups with at least this share of a batch's rows are joined by broadcast: at most 1 / share of them exist.
HOT_SHARE = 0.001


class DigestIndex:
    """Digests of every text seen so far and the document that holds each text.

    ``path`` is a folder on storage that the whole cluster shares; an index found there is
    continued.
    """

    def __init__(self, spark: SparkSession, path: str, key_type: str = "bigint", buckets: int = 32):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{sha256(path.encode()).hexdigest()[:24]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest string, holder {key_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Append the batch's new texts and say for every row whether it stays.

        Texts are equal when all their characters are; null counts as empty.  Of equal new
        texts the row with the largest key stays, and exactly one of rows that repeat that
        key; texts that the index held before are dropped, unless this row is the one that it
        holds, as when a stopped job repeats its batch.  Returns ``key, holder,
        group_size, kept, digest``, one row for each row of the batch.  Other columns are
        not read, and an empty batch gives an empty result.
        """
        rows = staged(documents.select(
            F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"),
            F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256).alias("digest")), "digests")
        groups = staged(rows.groupBy("digest").agg(
            F.max(F.struct("key", "row")).alias("last"), F.count("*").alias("group_size"))
            .join(self.rows().hint("merge"), "digest", "left")
            .select("digest", "group_size", (F.col("holder").isNull() | (F.col("holder") == F.col("last.key"))).alias("new"),
                    F.coalesce("holder", "last.key").alias("holder"), F.col("last.row").alias("last_row")), "digest_groups")
        groups.where("new").select("digest", "holder").hint("merge") \
            .join(self.rows().hint("merge"), "digest", "left_anti") \
            .repartition(self.buckets, "digest").write.insertInto(self.table)
        hot = groups.where(F.col("group_size") >= max(2.0, rows.count() * HOT_SHARE))
        cold = rows.join(F.broadcast(hot.select("digest")), "digest", "left_anti").join(groups, "digest")
        return rows.join(F.broadcast(hot), "digest").unionByName(cold).select(
            F.col("key").alias(key), "holder", "group_size",
            (F.col("new") & (F.col("row") == F.col("last_row"))).alias("kept"), "digest")

    def keep_new(self, documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Append the batch and return its rows that stay, with all their columns."""
        stays = self.add(documents, key, text).where("kept").select(F.col(key).alias("_key"), F.col("digest").alias("_digest"))
        digest = F.sha2(F.coalesce(documents[text], F.lit("")).cast("binary"), 256)
        return documents.join(stays, documents[key].eqNullSafe(F.col("_key")) & (digest == F.col("_digest"))) \
            .dropDuplicates(["_key", "_digest"]).select(*documents.columns)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate all documents into a new index; the largest key of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every document.
    """
    documents = read_table(spark, tables_dir, "documents")
    index = DigestIndex(spark, new_run_dir(spark, "llm/digest_index"))
    return index.add(documents).select("doc_id", F.col("holder").alias("keep_id"), "group_size", "kept",
                                       F.col("digest").alias("text_sha256"))
