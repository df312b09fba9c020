"""Put right what synchronisation or people got wrong: drifted copies and deleted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import new_run_dir
from tallyline.sources.tables import read_table
from tallyline.sources.topics import read_topic
from tallyline.streaming.live_tables import COLUMNS, LIVE_CTE, LiveTables, newest, source_changes

SNAPSHOT_TIME = "2026-04-01 00:00:00"  # of the source tables, and the start of the clean-up that followed
CONTENT = ["invoice_id", "name", "code", "created_at", "last_updated_at"]


def source_rows(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of both source tables in the form of the live copies; items without an invoice are left out."""
    items = items.join(invoices.select(F.col("id").alias("invoice_id"), "last_updated_at"), "invoice_id")
    return invoices.withColumn("table_name", F.lit("invoice")).unionByName(
        items.withColumn("table_name", F.lit("invoice_item")), allowMissingColumns=True).select(*COLUMNS)


def differences(source: DataFrame, copies: DataFrame) -> DataFrame:
    """What must happen to ``copies`` to equal ``source``: ``table_name, id, action`` and the source row's content.

    An item's change time is its invoice's and doesn't count as a difference.
    """
    def compared(alias: str):
        changed_at = F.when(F.col("table_name") == "invoice", F.col(f"{alias}.last_updated_at"))
        return F.struct(*[f"{alias}.{c}" for c in CONTENT[:-1]], changed_at.alias("changed_at"))

    keys = ["table_name", "id"]
    both = source.select(*keys, F.struct(*CONTENT).alias("s")).join(copies.select(*keys, F.struct(*CONTENT).alias("c")), keys, "full")
    action = F.when(F.col("c").isNull(), "insert").when(F.col("s").isNull(), "delete") \
        .when(~compared("s").eqNullSafe(compared("c")), "update")
    return both.select(*keys, action.alias("action"), "s.*").where("action IS NOT NULL")


def apply_differences(live: LiveTables, found: DataFrame, as_of: str) -> None:
    """Merge ``found`` into the stored copies as the state at ``as_of``.

    Older records that arrive again don't undo it, and later changes and deletions still count.
    Invoices are written before their items and deleted after them.
    """
    at, gone = F.lit(as_of).cast("timestamp"), F.col("action") == "delete"
    place = F.struct(at.alias("last_updated_at"), at.alias("ts"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))
    changes = found.select("table_name", "id", F.when(~gone, F.struct(*CONTENT)).alias("version"),
                           F.when(~gone, place).alias("place"), F.when(gone, at).alias("deleted_at"))
    invoice, deletion = F.col("table_name") == "invoice", F.col("deleted_at").isNotNull()
    for step in (invoice & ~deletion, ~invoice, invoice & deletion):
        live.merge(changes.where(step))
    live.rebuild_documents()


def repair_copies(live: LiveTables, source: DataFrame, as_of: str) -> DataFrame:
    """Bring the live copies in line with ``source`` as it stood at ``as_of``; returns the differences found."""
    folder = new_run_dir(live.spark, "sync-differences")  # the copies they are read from change
    found = differences(source, live.rows())
    found.write.parquet(folder)
    found = live.spark.read.schema(found.schema).parquet(folder)
    apply_differences(live, found, as_of)
    return found


def sync_repair(spark: SparkSession, tables_dir: str, as_of: str = SNAPSHOT_TIME, home: str | None = None) -> DataFrame:
    """Fill copies from the topics up to the snapshot of the source tables, compare and repair them.

    Returns one row per difference.  Deletions from ``as_of`` on are not part of the snapshot.
    """
    live = LiveTables(spark, home or new_run_dir(spark, "repaired-tables"))
    deletions = read_topic(spark, tables_dir, "deletion_events").where(F.col("value.deleted_at") < F.lit(as_of).cast("timestamp"))
    live.merge(source_changes(read_topic(spark, tables_dir, "invoice_events"), read_topic(spark, tables_dir, "item_events"), deletions))
    found = repair_copies(live, source_rows(read_table(spark, tables_dir, "invoice"), read_table(spark, tables_dir, "invoice_item")), as_of)
    of_item = F.col("table_name") == "invoice_item"
    return found.select("table_name", "id", "action", *CONTENT[:-1], F.when(~of_item, F.col("last_updated_at")).alias("last_updated_at"))


def undo_deletions(spark: SparkSession, tables_dir: str, since: str = SNAPSHOT_TIME) -> DataFrame:
    """Rows deleted at or after ``since`` and not back yet, with their newest published content.

    ``restorable`` says whether a row can be put back: it was published, and an item's invoice is
    live or can be put back too.
    """
    rows = newest(source_changes(*[read_topic(spark, tables_dir, t) for t in ("invoice_events", "item_events", "deletion_events")]))
    late = F.col("deleted_at") >= F.lit(since).cast("timestamp")
    back = F.coalesce(F.col("deleted_at") < F.col("version.last_updated_at"), F.lit(False))
    invoices = rows.where("table_name = 'invoice' AND version IS NOT NULL").where(F.col("deleted_at").isNull() | back | late) \
        .select(F.col("id").alias("parent"))
    lost = rows.where(late & ~back)
    restorable = F.col("version").isNotNull() & ((F.col("table_name") == "invoice") | F.col("parent").isNotNull())
    return lost.join(invoices, F.col("version.invoice_id") == F.col("parent"), "left") \
        .select("table_name", "id", "deleted_at", restorable.alias("restorable"), "version.*")


# ------------------------------------------------------ result statements (DuckDB SQL)

COPY_DIFFERENCES_SQL = LIVE_CTE.replace("AND e.value.deleted_at >=", f"AND e.value.deleted_at < TIMESTAMPTZ '{SNAPSHOT_TIME}+00' AND e.value.deleted_at >=") + """
, source AS (
  SELECT 'invoice' AS table_name, id, NULL AS invoice_id, NULL AS name, code, created_at, last_updated_at FROM invoice
  UNION ALL
  SELECT 'invoice_item', id, invoice_id, name, NULL, NULL, NULL FROM invoice_item WHERE invoice_id IN (SELECT id FROM invoice)
), copies AS (
  SELECT * REPLACE (CASE WHEN table_name = 'invoice' THEN last_updated_at END AS last_updated_at) FROM live
)
SELECT s.table_name, s.id, CASE WHEN c.id IS NULL THEN 'insert' ELSE 'update' END AS action,
  s.invoice_id, s.name, s.code, s.created_at, s.last_updated_at
FROM source s LEFT JOIN copies c ON s.table_name = c.table_name AND s.id = c.id
WHERE c.id IS NULL OR (s.invoice_id, s.name, s.code, s.created_at, s.last_updated_at)
  IS DISTINCT FROM (c.invoice_id, c.name, c.code, c.created_at, c.last_updated_at)
UNION ALL
SELECT table_name, id, 'delete', NULL, NULL, NULL, NULL, NULL FROM copies c
WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.table_name = c.table_name AND s.id = c.id)
"""

LOST_ROWS_SQL = LIVE_CTE + f"""
, d AS (
  SELECT value.table_name AS table_name, value.id AS id, max(value.deleted_at) AS deleted_at FROM deletion_events
  WHERE value.table_name IS NOT NULL AND value.id IS NOT NULL GROUP BY ALL
  HAVING max(value.deleted_at) >= TIMESTAMPTZ '{SNAPSHOT_TIME}+00'
), lost AS (
  SELECT d.table_name, d.id, deleted_at, n.id IS NOT NULL AS published, invoice_id, name, code, created_at, last_updated_at
  FROM d LEFT JOIN n ON d.table_name = n.table_name AND d.id = n.id WHERE n.id IS NULL OR last_updated_at <= deleted_at
), parents AS (
  SELECT id FROM live WHERE table_name = 'invoice' UNION SELECT id FROM lost WHERE table_name = 'invoice' AND published
)
SELECT table_name, id, deleted_at,
  published AND (table_name = 'invoice' OR coalesce(invoice_id IN (SELECT id FROM parents), false)) AS restorable,
  invoice_id, name, code, created_at, last_updated_at
FROM lost
"""
