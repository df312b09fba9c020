"""Benchmark passages in documents, by a prefix-filtered join of word windows.

Every run of ``window`` words of a benchmark item is a set that a document must contain
whole, in order and side by side.  Its words are ordered by how rare they are in all
documents; since all of them must occur, the rarest one alone is a sufficient prefix.  Only
document words equal to such a prefix word become candidates, the word's position must
leave room for the whole window, and the words around it are then compared exactly.

All work on documents is done by Spark's own functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.staging import staged
from tallyline.sources.tables import read_table

# Words are runs of digits, Latin letters and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATOR_CHARS = "".join(c for c in map(chr, range(128)) if not c.isalnum())

# Benchmark rows broadcast at once; a larger benchmark is searched in blocks of this size.
BROADCAST_ROWS = 200_000


def _lower(text: Column) -> Column:
    """A-Z in lower case, all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words_and_end(text: Column) -> Column:
    """Words of a text in their own case, followed by an empty word; two empty words if there are none."""
    return F.split(F.concat(F.ltrim(F.coalesce(text, F.lit("")), F.lit(_SEPARATOR_CHARS)), F.lit(" ")), SEPARATORS)


def benchmark_windows(items: DataFrame, window: int, item: str, text: str) -> DataFrame:
    """``passage, length, items``: each distinct window, its word count, and the items that hold it."""
    words = F.array_remove(words_and_end(_lower(F.col(text))), "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return items.select(F.col(item).cast("string").alias("item"), words.alias("words")) \
        .where((F.size("words") > 0) & F.col("item").isNotNull()) \
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("words")) \
        .groupBy(F.array_join("words", " ").alias("passage"), F.size("words").alias("length")) \
        .agg(F.collect_set("item").alias("items"))


def _with_prefix(windows: DataFrame, documents: DataFrame, text: str) -> DataFrame:
    """Add each window's rarest word over all documents as ``prefix``, and its position as ``at``."""
    each = windows.select("passage", F.posexplode(F.split("passage", " ")).alias("at", "word")) \
        .withColumn("word", F.lower("word"))
    vocabulary = each.select("word").distinct()
    if vocabulary.count() <= BROADCAST_ROWS:
        vocabulary = F.broadcast(vocabulary)
    counts = documents.select(F.explode(words_and_end(F.col(text))).alias("word")).withColumn("word", F.lower("word")) \
        .join(vocabulary, "word", "left_semi").groupBy("word").count()
    rarest = each.join(counts, "word", "left").groupBy("passage").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at")).alias("rarest"))
    return windows.join(rarest, "passage").select("passage", "length", "items", F.col("rarest.word").alias("prefix"),
                                                  F.col("rarest.at").alias("at"))


def find_benchmark(documents: DataFrame, items: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which words of each document belong to a benchmark window, and to which items.

    An item of fewer than ``window`` words is one window; items without words or without an
    id are ignored.  Returns ``key, n_words, n_hit, items`` for every row of ``documents``,
    repeated ones too; ``items`` is a sorted list of item ids as text.  Null texts have no
    words.  Other columns are not read.
    """
    windows = staged(benchmark_windows(items, window, item, item_text), "benchmark_windows")
    windows = staged(_with_prefix(windows, documents, text), "benchmark_prefixes")
    blocks = max(1, -(-windows.count() // BROADCAST_ROWS))
    texts = documents.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"),
                             words_and_end(F.col(text)).alias("words"))
    # The empty word after each text meets this row, which carries the text's length along.
    end = documents.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("passage"), F.lit(0).alias("length"), F.array().cast("array<string>").alias("items"),
        F.lit("").alias("prefix"), F.lit(0).alias("at"))
    found = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == block)
        start = F.col("place") - F.col("at")
        there = _lower(F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " "))
        hits = texts.select("key", "row", "words", F.posexplode("words").alias("place", "word")) \
            .join(F.broadcast(part.unionByName(end) if block == 0 else part), F.lower("word") == F.col("prefix")) \
            .where(F.col("passage").isNull() | (start >= 0) & (start + F.col("length") < F.size("words"))
                   & (there == F.col("passage"))) \
            .select("key", "row", "place", "passage", "items",
                    F.when(F.col("passage").isNotNull(), F.sequence(start, start + F.col("length") - 1)).alias("hit"))
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("row", "key").agg(
        F.min(F.when(F.col("passage").isNull(), F.col("place"))).cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_set("hit")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")) \
        .select(F.col("key").alias(key), "n_words", "n_hit", "items")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check all documents against the benchmark in windows of 10 words.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.
    """
    return find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
