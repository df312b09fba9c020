"""Balanced shards by longest-processing-time scheduling.

Equal texts must share a shard.  Texts are hashed into a fixed number of groups per shard,
so equal texts always fall into one group; Spark sums each group's size, and the groups,
largest first, go to the least loaded shard through a heap.  What the heap sees depends on
the number of shards, never on the number of documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.staging import staged
from tallyline.sources.tables import read_table

GROUPS_PER_SHARD = 1000
ROW_BYTES = 8  # what a row costs besides its text
CELLS = 256  # parts of a shard that are numbered independently


def longest_first(sizes: Iterable[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each ``(group, size)``: largest first, each to the least loaded shard; ties by number."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for group, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed[group] = shard
    return placed


def balanced_shards(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, size, text_crc32, shard, slot`` of every row.

    A row's size is its text's UTF-8 bytes plus 8; a null text is empty.  Shards differ in
    bytes by about one group, unless a single text's copies outweigh a shard.  Slots count
    from 0 in each shard without gaps; repeated rows each get their own.
    """
    spark = documents.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = staged(documents.select(
        F.col(key).alias("key"), (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(body), F.lit(shards * GROUPS_PER_SHARD)).alias("group"),
        F.pmod(F.xxhash64(F.col(key), F.lit("cell")), F.lit(CELLS)).alias("cell")), "shard_sizes")
    sizes = rows.groupBy("group").agg(F.sum("size")).collect()
    placed = spark.createDataFrame(list(longest_first(sizes, shards).items()), "group long, shard int")
    rows = rows.join(F.broadcast(placed), "group")
    before = rows.groupBy("shard", "cell").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - F.col("count"))
    number = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key", "text_crc32"))
    return rows.withColumn("number", number).join(F.broadcast(before.drop("count")), ["shard", "cell"]) \
        .select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Put all documents into shards of nearly equal bytes, equal texts together.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.  The law is
    ``bytes``; ``grown_shard``, the shard after adding one more, is null because balancing
    by size moves documents anew.
    """
    return balanced_shards(read_table(spark, tables_dir, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
