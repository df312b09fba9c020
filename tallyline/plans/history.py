"""What happened to each invoice over time, read from the change and deletion topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import array_default_empty
from tallyline.operators.ordering import neighbour
from tallyline.schemas import INVOICE_FIELDS, ITEM_FIELDS
from tallyline.sources.topics import read_topic, value_complete


def invoice_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published version of each invoice with the period in which it was valid.

    Versions and deletions form one timeline per invoice; a version ends where the next entry
    begins.  A deletion at the very time of a version ends that version at once.
    """
    versions = read_topic(spark, tables_dir, "invoice_events").where(value_complete(INVOICE_FIELDS)) \
        .groupBy(F.col("value.id").alias("id"), F.col("value.last_updated_at").alias("at")) \
        .agg(F.max_by("value", F.struct("ts", "partition", "offset")).alias("version"))
    deletions = read_topic(spark, tables_dir, "deletion_events").where("value.table_name = 'invoice'") \
        .select(F.col("value.id").alias("id"), F.col("value.deleted_at").alias("at")).dropna().distinct()
    timeline = versions.withColumn("deletion", F.lit(False)) \
        .unionByName(deletions.withColumn("deletion", F.lit(True)), allowMissingColumns=True)
    ended = neighbour(timeline, "id", ["at", "deletion"], "at", "next", after=True).where(~F.col("deletion"))
    return ended.select("id", "version.code", "version.created_at", F.col("at").alias("valid_from"),
                        F.col("next.at").alias("valid_to"), F.col("next").isNull().alias("is_current"))


def invoice_document_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete document of every version in ``invoice_history``, with the items published for it.

    Items belong to the version whose change time they carry, however late they were published.
    An item published more than once for a version counts once, under its newest name.
    """
    items = read_topic(spark, tables_dir, "item_events").where(value_complete(ITEM_FIELDS)) \
        .groupBy(F.col("value.invoice_id").alias("id"), F.col("value.last_updated_at").alias("valid_from"), F.col("value.id").alias("item_id")) \
        .agg(F.max_by("value.name", F.struct("ts", "partition", "offset")).alias("name")) \
        .groupBy("id", "valid_from").agg(F.array_sort(F.collect_list(F.struct(F.col("item_id").alias("id"), "name"))).alias("items"))
    return invoice_history(spark, tables_dir).join(items, ["id", "valid_from"], "left").select(
        "id", "valid_from", "valid_to", "code", "created_at", array_default_empty("items").alias("items"))


def invoice_item_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that each invoice change added or removed.

    Every change publishes all items the invoice then has.  An item counts +1 at each version
    that has it and -1 at the version after; where both meet, nothing changed.
    """
    invoices = read_topic(spark, tables_dir, "invoice_events").select(
        F.col("value.id").alias("invoice_id"), F.col("value.last_updated_at").alias("at")).dropna()
    items = read_topic(spark, tables_dir, "item_events").select(
        "value.invoice_id", F.col("value.last_updated_at").alias("at"), F.col("value.id").alias("item_id")) \
        .dropna().distinct()
    versions = invoices.unionByName(items.select("invoice_id", "at")).distinct()
    versions = neighbour(versions, "invoice_id", ["at"], "at", "previous")
    versions = neighbour(versions, "invoice_id", ["at"], "at", "next", after=True)
    marks = F.array(
        F.when(F.col("previous").isNotNull(), F.struct(F.col("at").alias("changed_at"), F.lit(1).alias("n"))),
        F.when(F.col("next").isNotNull(), F.struct(F.col("next.at").alias("changed_at"), F.lit(-1).alias("n"))))
    return items.join(versions, ["invoice_id", "at"]) \
        .select("invoice_id", "item_id", F.explode(marks).alias("mark")).where("mark IS NOT NULL") \
        .groupBy("invoice_id", "mark.changed_at", "item_id").agg(F.sum("mark.n").alias("n")).where("n != 0") \
        .select("invoice_id", "changed_at", "item_id", F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"))


# ------------------------------------------------------ result statements (DuckDB SQL)

INVOICE_HISTORY_SQL = """
WITH v AS (
  SELECT value.id AS id, value.last_updated_at AS valid_from, arg_max(value, (ts, "partition", "offset")) AS v
  FROM invoice_events
  WHERE value.id IS NOT NULL AND value.code IS NOT NULL AND value.created_at IS NOT NULL
    AND value.last_updated_at IS NOT NULL
  GROUP BY ALL
), d AS (
  SELECT v.id, valid_from, min(e.value.deleted_at) AS deleted_at
  FROM v JOIN deletion_events e ON e.value.table_name = 'invoice' AND e.value.id = v.id AND e.value.deleted_at >= valid_from
  GROUP BY ALL
), p AS (
  SELECT v.id, v.v.code AS code, v.v.created_at AS created_at, v.valid_from,
    least(lead(v.valid_from) OVER (PARTITION BY v.id ORDER BY v.valid_from), d.deleted_at) AS valid_to
  FROM v LEFT JOIN d ON v.id = d.id AND v.valid_from = d.valid_from
)
SELECT *, valid_to IS NULL AS is_current FROM p
"""

INVOICE_DOCUMENT_HISTORY_SQL = f"""
WITH h AS ({INVOICE_HISTORY_SQL}), n AS (
  SELECT value.invoice_id AS id, value.last_updated_at AS valid_from, value.id AS item_id,
    arg_max(value.name, (ts, "partition", "offset")) AS name
  FROM item_events
  WHERE value.id IS NOT NULL AND value.invoice_id IS NOT NULL AND value.name IS NOT NULL AND value.last_updated_at IS NOT NULL
  GROUP BY ALL
), i AS (
  SELECT id, valid_from, list({{'id': item_id, 'name': name}} ORDER BY item_id) AS items FROM n GROUP BY ALL
)
SELECT id, valid_from, valid_to, code, created_at, coalesce(items, []) AS items FROM h LEFT JOIN i USING (id, valid_from)
"""

INVOICE_ITEM_CHANGES_SQL = """
WITH i AS (
  SELECT DISTINCT value.invoice_id AS invoice_id, value.last_updated_at AS changed_at, value.id AS item_id FROM item_events
  WHERE value.invoice_id IS NOT NULL AND value.last_updated_at IS NOT NULL AND value.id IS NOT NULL
), v AS (
  SELECT invoice_id, changed_at FROM i
  UNION
  SELECT value.id, value.last_updated_at FROM invoice_events WHERE value.id IS NOT NULL AND value.last_updated_at IS NOT NULL
), s AS (
  SELECT *, lag(changed_at) OVER (PARTITION BY invoice_id ORDER BY changed_at) AS previous FROM v
), later AS (
  SELECT s.*, item_id FROM s JOIN i USING (invoice_id, changed_at) WHERE previous IS NOT NULL
), earlier AS (
  SELECT s.*, item_id FROM s JOIN i ON s.invoice_id = i.invoice_id AND s.previous = i.changed_at
)
SELECT invoice_id, changed_at, item_id, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT invoice_id, changed_at, item_id, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
"""
