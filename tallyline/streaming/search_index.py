"""A word index over the current invoice documents, kept up to date with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import normal_name, normalize_name
from tallyline.session import new_run_dir
from tallyline.sources.stored import PartTable, gather
from tallyline.sources.tables import stream_path
from tallyline.streaming.live_tables import LiveTables

WORD = r"[\p{L}\p{M}\p{N}]+"  # letters, marks and numbers of any script
ENTRY = "word string, invoice_id string, hits long"


def word_entries(documents: DataFrame) -> DataFrame:
    """``word, invoice_id, bucket, hits``: how often each word occurs in a document's code and item names.

    Texts are brought together by bucket before they are cut into words, which need no further shuffle.
    """
    texts = documents.select(F.col("id").alias("invoice_id"), "bucket", F.explode(F.concat(F.array("code"), F.col("items.name"))).alias("text")) \
        .groupBy("invoice_id", "bucket", "text").agg(F.count("*").alias("times")).withColumn("text", normalize_name("text"))
    words = gather(texts, "bucket", "invoice_id").withColumn("word", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))))
    return words.groupBy("word", "invoice_id", "bucket", "share").agg(F.sum("times").alias("hits")).drop("share")


class InvoiceIndex:
    """The index in ``home``, in the same buckets as the documents and sorted by word in each.

    A changed document replaces the entries of its bucket only, and a search skips all parts of a
    file that can't hold the word.
    """

    def __init__(self, spark: SparkSession, home: str, buckets: int = 32):
        self.live = LiveTables(spark, f"{home}/tables", buckets, follow=self._replace)
        schema = spark.createDataFrame([], ENTRY).schema
        self.stored = PartTable(spark, f"{home}/words", schema, "bucket", order=("word", "invoice_id"))

    def _replace(self, buckets: list[int]) -> None:
        self.stored.replace(word_entries(self.live.stored_documents.read(buckets)), buckets, gathered=True)

    def sync(self, invoices: str, items: str, deletions: str) -> None:
        """Take in what arrived in the three topic folders since the last call."""
        self.live.sync(invoices, items, deletions)

    def entries(self) -> DataFrame:
        return self.stored.read().select("word", "invoice_id", "hits")

    def find(self, word: str) -> DataFrame:
        """Invoices with a word, in whatever case or Unicode form it is given."""
        return self.entries().where(F.col("word") == normal_name(word))


def invoice_search_index(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Bring the word index of the current invoice documents up to date and return its entries."""
    index = InvoiceIndex(spark, home or new_run_dir(spark, "invoice-index"))
    index.sync(*[stream_path(tables_dir, t) for t in ("invoice_events", "item_events", "deletion_events")])
    return index.entries()
