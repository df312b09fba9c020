"""Erase what belongs to deleted invoices from stored logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.schemas import INVOICE_FIELDS
from tallyline.session import new_run_dir
from tallyline.sources.stored import PartTable
from tallyline.sources.topics import read_topic, value_complete

# The value field that names a record's invoice, for each log.
LOGS = {"invoice_events": "id", "item_events": "invoice_id", "invoice_documents": "id"}


def stored_log(spark: SparkSession, records: DataFrame, folder: str) -> PartTable:
    """The log stored by day in ``folder``; ``records`` fill it if it is new."""
    log = PartTable(spark, folder, records.schema, "day")
    if not log.slots():
        records = records.withColumn("day", F.unix_date(F.to_date("ts")).cast("long"))
        log.replace(records, [row.day for row in records.select("day").distinct().collect()])
    return log


def deleted_invoices(invoices: DataFrame, deletions: DataFrame) -> DataFrame:
    """``invoice_id`` of invoices that were deleted and have no version from after their last deletion."""
    deleted = deletions.where(value_complete(["table_name", "id", "deleted_at"])).where("value.table_name = 'invoice'") \
        .groupBy(F.col("value.id").alias("invoice_id")).agg(F.max("value.deleted_at").alias("deleted_at"))
    versions = invoices.where(value_complete(INVOICE_FIELDS)) \
        .groupBy(F.col("value.id").alias("invoice_id")).agg(F.max("value.last_updated_at").alias("changed_at"))
    return deleted.join(versions, "invoice_id", "left") \
        .where("changed_at IS NULL OR changed_at <= deleted_at").select("invoice_id")


def erase(log: PartTable, owner: Column, erased: DataFrame) -> list[int]:
    """Remove the records whose ``owner`` is among ``erased``; returns the days that were rewritten.

    Days without such records stay as they are.  A day is first written without the records
    beside its old files, which are then replaced too.  A run that stops between the two is
    finished by the next one; no other record is ever missing.
    """
    half_done = log.note()
    if half_done:
        log.replace(log.read(half_done), half_done)
    rows = log.read().withColumn("invoice_id", owner)
    days = sorted(row.day for row in rows.join(erased, "invoice_id", "left_semi").select("day").distinct().collect())
    if days:
        kept = log.read(days).withColumn("invoice_id", owner).join(erased, "invoice_id", "left_anti").drop("invoice_id")
        log.replace(kept, days, note=days)
        log.replace(log.read(days), days)
    return days


def purge_deleted_invoices(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Erase deleted invoices from both change topics and the event log; returns the places of what remains.

    The logs are kept in ``home``.  Records are matched by the invoice in their value, or by key
    where that is null.  The deletion records themselves stay, so that copies elsewhere can follow.
    """
    home = home or new_run_dir(spark, "purged-logs")
    logs = {name: stored_log(spark, read_topic(spark, tables_dir, name), f"{home}/{name}") for name in LOGS}
    erased_dir = new_run_dir(spark, "erased-invoices")  # fixed before the topics that name them change
    deleted_invoices(logs["invoice_events"].read(), read_topic(spark, tables_dir, "deletion_events")).write.parquet(erased_dir)
    erased = spark.read.schema("invoice_id string").parquet(erased_dir)
    for name, field in LOGS.items():
        erase(logs[name], F.coalesce(f"value.{field}", "key"), erased)
    return reduce(DataFrame.unionByName, [log.read().select("topic", "partition", "offset", "key", "ts") for log in logs.values()])


# ------------------------------------------------------ result statements (DuckDB SQL)

REMAINING_RECORDS_SQL = """
WITH d AS (
  SELECT value.id AS id, max(value.deleted_at) AS deleted_at FROM deletion_events
  WHERE value.table_name = 'invoice' AND value.id IS NOT NULL AND value.deleted_at IS NOT NULL GROUP BY ALL
), erased AS (
  SELECT id FROM d WHERE NOT EXISTS (
    SELECT 1 FROM invoice_events e WHERE e.value.id = d.id AND e.value.code IS NOT NULL
      AND e.value.created_at IS NOT NULL AND e.value.last_updated_at > d.deleted_at)
), logs AS (
  SELECT topic, "partition", "offset", key, ts, coalesce(value.id, key) AS invoice_id FROM invoice_events
  UNION ALL
  SELECT topic, "partition", "offset", key, ts, coalesce(value.invoice_id, key) FROM item_events
  UNION ALL
  SELECT topic, "partition", "offset", key, ts, coalesce(value.id, key) FROM invoice_documents
)
SELECT topic, "partition", "offset", key, ts FROM logs l
WHERE NOT EXISTS (SELECT 1 FROM erased e WHERE e.id = l.invoice_id)
"""
