"""Live copies of both source tables, kept from the change and deletion topics.

Each micro-batch is reduced to one row per source row, its newest version and its latest
deletion, and merged into the stored copies.  Such rows merge in any order and any number of
times, so late, repeated and redelivered records change nothing.  An item whose invoice is missing stays stored and shows
up once the invoice does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.schemas import DELETION_EVENT, DOCUMENT_VALUE, INVOICE_EVENT, INVOICE_FIELDS, ITEM_EVENT, ITEM_FIELDS
from tallyline.session import new_run_dir
from tallyline.sources.stored import PartTable, StateFile, gather
from tallyline.sources.tables import stream_path
from tallyline.sources.topics import read_topic_stream, value_complete

COLUMNS = ["table_name", "id", "invoice_id", "name", "code", "created_at", "last_updated_at"]


STORED_ROW = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("version", T.StructType([
        T.StructField("invoice_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("last_updated_at", T.TimestampType()),
    ])),
    T.StructField("place", T.StructType([
        T.StructField("last_updated_at", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ])),
    T.StructField("deleted_at", T.TimestampType()),
])


def newest(changes: DataFrame, *within: str) -> DataFrame:
    """One row per table and id: ``version`` with the greatest ``place``, latest ``deleted_at``."""
    return changes.groupBy(*within, "table_name", "id").agg(
        F.max_by("version", "place").alias("version"), F.max("place").alias("place"),
        F.max("deleted_at").alias("deleted_at"))


def source_changes(invoices: DataFrame, items: DataFrame, deletions: DataFrame) -> DataFrame:
    """The records of all three topics in one form; those with a null value field are skipped."""
    def versions(records: DataFrame, table: str, fields: list[str]) -> DataFrame:
        version = F.struct(*[(F.col(f"value.{c}") if c in fields else F.lit(None).cast(kind)).alias(c) for c, kind in (
            ("invoice_id", "string"), ("name", "string"), ("code", "string"), ("created_at", "timestamp"),
            ("last_updated_at", "timestamp"))])
        return records.where(value_complete(fields)).select(
            F.lit(table).alias("table_name"), "value.id", version.alias("version"),
            F.struct("value.last_updated_at", "ts", "partition", "offset").alias("place"))

    removed = deletions.where(value_complete(["table_name", "id", "deleted_at"])) \
        .select("value.table_name", "value.id", "value.deleted_at")
    return versions(invoices, "invoice", INVOICE_FIELDS).unionByName(versions(items, "invoice_item", ITEM_FIELDS)) \
        .unionByName(removed, allowMissingColumns=True)


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(buckets)).cast("long")


class LiveTables:
    """Stored copies of both tables and of the invoices' documents in ``home``, in buckets by id.

    Each table has its own buckets, so that a change of few invoices leaves the items' files alone.

    ``sync`` takes in what arrived since the last call, from a saved position, and rewrites only
    the buckets that it changes.  A batch repeated after a stop changes nothing.

    ``follow`` is called with the buckets of documents that were rebuilt, to update what is derived
    from them; after a stop it is called again.
    """

    def __init__(self, spark: SparkSession, home: str, buckets: int = 32, follow: Callable[[list[int]], None] | None = None):
        # Copies that mix both tables in their buckets may lie beside this folder; a first sync reads the topics anew.
        self.home = f"{home.rstrip('/')}/by-table"
        self.spark, self.buckets, self.follow = spark, buckets, follow
        self.copies = PartTable(spark, f"{self.home}/rows", STORED_ROW, "bucket")
        self.stored_documents = PartTable(spark, f"{self.home}/documents", DOCUMENT_VALUE, "bucket")
        self.outdated = StateFile(spark, f"{self.home}/outdated")  # buckets of documents to rebuild

    def sync(self, invoices: str, items: str, deletions: str, max_files_per_trigger: int | None = None) -> None:
        """Read the three topic folders (or globs) up to their present end."""
        topics = [read_topic_stream(self.spark, path, schema, max_files_per_trigger) for path, schema in (
            (invoices, INVOICE_EVENT), (items, ITEM_EVENT), (deletions, DELETION_EVENT))]
        source_changes(*topics).writeStream.foreachBatch(lambda batch, _: self.merge(batch)).trigger(availableNow=True) \
            .option("checkpointLocation", f"{self.home}/progress").start().awaitTermination()
        self.rebuild_documents()

    def rebuild_documents(self) -> None:
        """Bring the documents in line with the merged changes."""
        outdated = self.outdated.read([])
        if outdated:
            self.stored_documents.replace(self._documents(outdated), outdated, gathered=True)
            if self.follow:
                self.follow(outdated)
            self.outdated.write([])

    def merge(self, changes: DataFrame) -> None:
        """Merge changes in the form of ``source_changes`` into the stored rows."""
        first = F.when(F.col("table_name") == "invoice", 0).otherwise(self.buckets)
        changes = changes.withColumn("bucket", first + bucket_of("id", self.buckets))
        touched = [row.bucket for row in changes.select("bucket").distinct().collect()]
        before = self.copies.read(touched)
        # A document changes with its invoice, with each of its items, and when an item leaves it.
        versions = changes.select("table_name", "id", "version")
        if self.copies.slots():
            versions = versions.unionByName(before.join(changes, ["table_name", "id"], "left_semi").select("table_name", "id", "version"))
        invoice = F.when(F.col("table_name") == "invoice", F.col("id")).otherwise(F.col("version.invoice_id"))
        owners = versions.select(invoice.alias("id")).where("id IS NOT NULL").select(bucket_of("id", self.buckets).alias("bucket")).distinct()
        self.outdated.write(sorted({*self.outdated.read([]), *[row.bucket for row in owners.collect()]}))
        together = gather(before.unionByName(changes), "bucket", "id")
        self.copies.replace(newest(together, "bucket", "share").drop("share"), touched, gathered=True)

    def _undeleted(self) -> DataFrame:
        """Published rows not deleted since their newest version."""
        return self.copies.read().where("version IS NOT NULL AND (deleted_at IS NULL OR deleted_at < place.last_updated_at)") \
            .select("table_name", "id", "version.*")

    def rows(self) -> DataFrame:
        """Live rows of both tables (``COLUMNS``): not deleted since their newest version, and
        for items, with a live invoice."""
        live = self._undeleted()
        invoices = live.where("table_name = 'invoice'")
        items = live.where("table_name = 'invoice_item'") \
            .join(invoices.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi")
        return invoices.unionByName(items).select(*COLUMNS)

    def _documents(self, buckets: list[int]) -> DataFrame:
        """Documents of the live invoices in some buckets, with all their live items, ordered by item id."""
        invoice, item = F.col("table_name") == "invoice", F.col("table_name") == "invoice_item"
        rows = self._undeleted().withColumn("owner", F.when(invoice, F.col("id")).when(item, F.col("invoice_id"))) \
            .withColumn("bucket", bucket_of("owner", self.buckets)).where(F.col("owner").isNotNull() & F.col("bucket").isin(buckets))
        return gather(rows, "bucket", "owner").groupBy("bucket", "share", "owner").agg(
            F.max(F.when(invoice, F.struct("code", "created_at", "last_updated_at"))).alias("invoice"),
            F.array_sort(F.collect_list(F.when(item, F.struct("id", "name")))).alias("items")) \
            .where("invoice IS NOT NULL").select(F.col("owner").alias("id"), "invoice.code", "items", "invoice.created_at", "invoice.last_updated_at", "bucket")

    def documents(self) -> DataFrame:
        """One complete document per live invoice."""
        return self.stored_documents.read().drop("bucket")


def synced_tables(spark: SparkSession, tables_dir: str, home: str | None) -> LiveTables:
    live = LiveTables(spark, home or new_run_dir(spark, "live-tables"))
    live.sync(*[stream_path(tables_dir, t) for t in ("invoice_events", "item_events", "deletion_events")])
    return live


def live_table_sync(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Bring the copies of both source tables up to date and return their live rows."""
    return synced_tables(spark, tables_dir, home).rows()


def current_invoice_documents(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Bring the copies up to date and return one complete document per live invoice."""
    return synced_tables(spark, tables_dir, home).documents()


# ------------------------------------------------------ result statements (DuckDB SQL)

LIVE_CTE = """
WITH changes AS (
  SELECT 'invoice' AS table_name, value.id AS id, NULL AS invoice_id, NULL AS name, value.code AS code,
    value.created_at AS created_at, value.last_updated_at AS last_updated_at, ts, "partition", "offset"
  FROM invoice_events
  WHERE value.id IS NOT NULL AND value.code IS NOT NULL AND value.created_at IS NOT NULL
    AND value.last_updated_at IS NOT NULL
  UNION ALL
  SELECT 'invoice_item', value.id, value.invoice_id, value.name, NULL, NULL, value.last_updated_at, ts, "partition", "offset"
  FROM item_events
  WHERE value.id IS NOT NULL AND value.invoice_id IS NOT NULL AND value.name IS NOT NULL
    AND value.last_updated_at IS NOT NULL
), n AS (
  SELECT DISTINCT ON (table_name, id) * FROM changes
  ORDER BY table_name, id, last_updated_at DESC, ts DESC, "partition" DESC, "offset" DESC
), kept AS (
  SELECT * FROM n WHERE NOT EXISTS (
    SELECT 1 FROM deletion_events e WHERE e.value.table_name = n.table_name AND e.value.id = n.id
      AND e.value.deleted_at >= n.last_updated_at)
), live AS (
  SELECT table_name, id, invoice_id, name, code, created_at, last_updated_at FROM kept
  WHERE table_name = 'invoice' OR invoice_id IN (SELECT id FROM kept WHERE table_name = 'invoice')
)
"""

LIVE_ROWS_SQL = LIVE_CTE + "SELECT * FROM live"

CURRENT_DOCUMENTS_SQL = LIVE_CTE + """
SELECT v.id, v.code,
  coalesce((SELECT list({'id': i.id, 'name': i.name} ORDER BY i.id) FROM live i
            WHERE i.table_name = 'invoice_item' AND i.invoice_id = v.id), []) AS items,
  v.created_at, v.last_updated_at
FROM live v WHERE v.table_name = 'invoice'
"""
