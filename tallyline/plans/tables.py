"""Jobs over the source tables: scans, incremental extracts, publishing to topics, checks
against the change logs, upserts, linked invoices and item names."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import normalize_name, uuid_text
from tallyline.operators.graph import connected_components
from tallyline.operators.joins import parent_inner_join
from tallyline.schemas import (INVOICE_FIELDS, INVOICE_RECORD, INVOICE_SOURCE, INVOICE_TOPIC,
                               ITEM_FIELDS, ITEM_RECORD, ITEM_SOURCE, ITEM_TOPIC, LOG_PARTITIONS, TOPIC_PREFIX)
from tallyline.session import new_run_dir
from tallyline.sources.extract import MarkStore, equal_cuts, latest_marks, poll, publish, table_scan
from tallyline.sources.stored import PartTable
from tallyline.sources.tables import read_table
from tallyline.sources.topics import value_complete

# Settled upper bound of the extracts: changes after it are left to the next poll.
SETTLED_HI = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)

# Where each source publishes: a table source's topic is prefix + table name, a query
# source's topic is its prefix.
SOURCES = {
    INVOICE_SOURCE: {"kind": "table", "prefix": TOPIC_PREFIX, "table": "invoice"},
    ITEM_SOURCE: {"kind": "query", "prefix": ITEM_TOPIC},
}


def topic_for(source: str) -> str:
    spec = SOURCES[source]
    return spec["prefix"] + spec["table"] if spec["kind"] == "table" else spec["prefix"]


def item_query(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """The item source's query: items inner-joined to their invoice, carrying the invoice's
    change time (the only time an item has)."""
    return parent_inner_join(items, invoices).select(
        F.col("item_id").alias("id"), "invoice_id", "name", "last_updated_at")


# -------------------------------------------------------------------------------- scans

def jdbc_table_scan(spark: SparkSession, tables_dir: str, ranges: int = 4) -> DataFrame:
    """Full first-poll load of the allow-listed ``invoice`` table, read in ranges of its creation
    time that hold about equally many rows.

    ``sources.extract.jdbc_scan`` reads the same ranges from a database.
    """
    invoices = read_table(spark, tables_dir, "invoice").select(*INVOICE_FIELDS)
    return table_scan(invoices, "created_at", equal_cuts(invoices, "created_at", ranges))


def extract_restart_from_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each connector resumes after a stop: its latest stored mark, or a full load."""
    return latest_marks(read_table(spark, tables_dir, "source_marks"))


def incremental_table_extract(spark: SparkSession, tables_dir: str, hi=SETTLED_HI,
                              state_dir: str | None = None) -> DataFrame:
    """Invoice rows changed after the stored mark and up to ``hi``; the mark then moves to ``hi``."""
    base = state_dir or new_run_dir(spark, "table-extract")
    store = MarkStore(spark, f"{base}/state", seed=read_table(spark, tables_dir, "source_marks"))
    invoices = read_table(spark, tables_dir, "invoice")
    return poll(store, INVOICE_SOURCE, invoices, "last_updated_at", hi, f"{base}/{INVOICE_TOPIC}")


def incremental_query_extract(spark: SparkSession, tables_dir: str, hi=SETTLED_HI,
                              state_dir: str | None = None) -> DataFrame:
    """Rows of the item query whose invoice changed after the stored mark and up to ``hi``."""
    base = state_dir or new_run_dir(spark, "query-extract")
    store = MarkStore(spark, f"{base}/state", seed=read_table(spark, tables_dir, "source_marks"))
    rows = item_query(read_table(spark, tables_dir, "invoice"), read_table(spark, tables_dir, "invoice_item"))
    return poll(store, ITEM_SOURCE, rows, "last_updated_at", hi, f"{base}/{ITEM_TOPIC}")


def topic_route(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Destination topic of every extracted row, each topic written to its own folder."""
    inv = read_table(spark, tables_dir, "invoice").select(
        F.lit(topic_for(INVOICE_SOURCE)).alias("topic"), F.lit(INVOICE_SOURCE).alias("source"), "id")
    items = read_table(spark, tables_dir, "invoice_item").select(
        F.lit(topic_for(ITEM_SOURCE)).alias("topic"), F.lit(ITEM_SOURCE).alias("source"), "id")
    out = output_dir or new_run_dir(spark, "topic-route")
    inv.unionByName(items).write.mode("overwrite").partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select("topic", "source", "id")


def publish_changes(invoices: DataFrame, items: DataFrame, home: str,
                    marks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Publish rows of both tables changed since their marks to the topics under ``home``.

    Records are named and carry their row's change time; equal keys share a partition, with
    the same number in both topics.  Each run appends its own subfolder to a topic, and a stopped run can be
    repeated without giving a record a new position (see ``sources.extract.publish``).
    ``marks`` are marks stored before ``home`` was begun; without any, both tables are
    published whole.  Returns the records of this run, one table per topic.
    """
    store, published = MarkStore(invoices.sparkSession, f"{home}/state", seed=marks), []
    for connector, rows, record, key in (
            (INVOICE_SOURCE, invoices.select(*INVOICE_FIELDS), INVOICE_RECORD, "id"),
            (ITEM_SOURCE, item_query(invoices, items), ITEM_RECORD, "invoice_id")):
        topic = topic_for(connector)

        def as_records(changed: DataFrame, topic=topic, key=key, record=record, fields=rows.columns) -> DataFrame:
            return changed.select(F.lit(topic).alias("topic"), "partition", "offset", F.col(key).alias("key"),
                                  F.date_trunc("millisecond", "last_updated_at").alias("ts"), F.struct(*fields).alias("value")) \
                .withMetadata("value", {"record_name": record, "record_namespace": "tallyline"})

        published.append(publish(store, connector, rows, "last_updated_at", F.pmod(F.hash(key), F.lit(LOG_PARTITIONS)),
                                 f"{home}/topics/{topic}", as_records))
    return published[0], published[1]


def record_time(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish both tables whole and return each record's time and place in its log."""
    records = publish_changes(read_table(spark, tables_dir, "invoice"), read_table(spark, tables_dir, "invoice_item"),
                              output_dir or new_run_dir(spark, "record-time"))
    invoices, items = [r.select("topic", "value.id", "key", "ts", "partition", "offset") for r in records]
    return invoices.unionByName(items)


def tables_to_topics(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish changed rows of both tables since their stored marks as keyed records, and
    return the records of this run (see ``publish_changes``)."""
    inv_out, item_out = publish_changes(
        read_table(spark, tables_dir, "invoice"), read_table(spark, tables_dir, "invoice_item"),
        output_dir or new_run_dir(spark, "tables-to-topics"), read_table(spark, tables_dir, "source_marks"))
    return inv_out.select("topic", "key", F.col("value.id").alias("id"), F.lit(None).cast("string").alias("invoice_id"),
                          F.lit(None).cast("string").alias("name"), F.col("value.code").alias("code"),
                          F.col("value.last_updated_at").alias("last_updated_at")) \
        .unionByName(item_out.select("topic", "key", F.col("value.id").alias("id"),
                                     F.col("value.invoice_id").alias("invoice_id"), F.col("value.name").alias("name"),
                                     F.lit(None).cast("string").alias("code"),
                                     F.col("value.last_updated_at").alias("last_updated_at")))


# -------------------------------------------------------------------------------- joins

def parent_inner_join_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item with its invoice's code and times; items without an invoice drop out."""
    return parent_inner_join(read_table(spark, tables_dir, "invoice_item"), read_table(spark, tables_dir, "invoice"))


def project_child_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item source's columns: item id, invoice id, name and the invoice's change time."""
    return item_query(read_table(spark, tables_dir, "invoice"), read_table(spark, tables_dir, "invoice_item"))


# ------------------------------------------------------------------------------- checks

def invoice_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Each broken rule per invoice row; failing rows are written to a quarantine table."""
    inv = read_table(spark, tables_dir, "invoice")
    rules = F.filter(F.array(
        F.when(~F.coalesce(uuid_text("id") & (F.length("id") == 36), F.lit(False)), F.lit("id_format")),
        F.when(F.col("code").isNull() | (F.trim("code") == ""), F.lit("code_empty")),
        F.when(F.length("code") > 255, F.lit("code_length")),
        F.when(F.col("last_updated_at") < F.col("created_at"), F.lit("time_order")),
        F.when(F.col("created_at").isNull() | F.col("last_updated_at").isNull(), F.lit("null_time")),
    ), lambda r: r.isNotNull())
    checked = inv.withColumn("rules", rules).where(F.size("rules") > 0)
    out = quarantine_dir or f"{new_run_dir(spark, 'invoice-checks')}/quarantine"
    checked.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("id", F.explode("rules").alias("rule"))


def item_fk_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose invoice does not exist."""
    items = read_table(spark, tables_dir, "invoice_item")
    inv = read_table(spark, tables_dir, "invoice").select(F.col("id").alias("_inv"))
    return items.join(inv, items["invoice_id"] == inv["_inv"], "left_anti").select("id", "invoice_id", "name")


def items_missing_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the table that the change log never published."""
    items = read_table(spark, tables_dir, "invoice_item")
    seen = read_table(spark, tables_dir, "item_events").select(F.col("value.id").alias("_id")) \
        .where(F.col("_id").isNotNull())
    return items.join(seen, items["id"] == seen["_id"], "left_anti").select("id", "invoice_id", "name")


def invoices_missing_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose current version never reached the change log, with the newest version
    that did (null if none)."""
    inv = read_table(spark, tables_dir, "invoice")
    ev = read_table(spark, tables_dir, "invoice_events").select(
        F.col("value.id").alias("_id"), F.col("value.last_updated_at").alias("_lu")).where(F.col("_id").isNotNull())
    missing = inv.join(ev, (inv["id"] == ev["_id"]) & (inv["last_updated_at"] == ev["_lu"]), "left_anti")
    newest = ev.groupBy("_id").agg(F.max("_lu").alias("published"))
    return missing.join(newest, missing["id"] == newest["_id"], "left").select("id", "last_updated_at", "published")


def document_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice: items in the table against items published for its current version."""
    inv = read_table(spark, tables_dir, "invoice").select("id", "last_updated_at")
    table_items = read_table(spark, tables_dir, "invoice_item").groupBy(F.col("invoice_id").alias("_t_id")) \
        .agg(F.count(F.lit(1)).alias("table_items"))
    pub = read_table(spark, tables_dir, "item_events").select(
        F.col("value.invoice_id").alias("_p_id"), F.col("value.last_updated_at").alias("_p_lu"),
        F.col("value.id").alias("_item")).where(F.col("_item").isNotNull()).distinct() \
        .groupBy("_p_id", "_p_lu").agg(F.count(F.lit(1)).alias("published_items"))
    out = inv.join(table_items, inv["id"] == table_items["_t_id"], "left") \
        .join(pub, (inv["id"] == pub["_p_id"]) & (inv["last_updated_at"] == pub["_p_lu"]), "left")
    t = F.coalesce("table_items", F.lit(0)).cast("long")
    p = F.coalesce("published_items", F.lit(0)).cast("long")
    return out.select("id", t.alias("table_items"), p.alias("published_items"), (t == p).alias("complete"))


# ------------------------------------------------------------------------------ upserts

def winning_changes(events: DataFrame, fields: list[str]) -> DataFrame:
    """Per ``value.id`` the change with the greatest ``last_updated_at``, then ts, partition,
    offset, among records with a key and a complete value."""
    ok = events.where(F.col("key").isNotNull() & value_complete(fields))
    order = F.struct(F.col("value.last_updated_at").alias("lu"), "ts", "partition", "offset")
    return ok.groupBy(F.col("value.id").alias("id")).agg(F.max_by("value", order).alias("c")) \
        .select("id", *[F.col(f"c.{f}").alias(f) for f in fields if f != "id"])


def merge_invoices(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert: a change replaces the row when strictly newer and is inserted when the id is
    new; untouched rows stay.  Idempotent and independent of record order."""
    t = target.select(*[F.col(f).alias(f"t_{f}") for f in INVOICE_FIELDS])
    c = changes.select(*[F.col(f).alias(f"c_{f}") for f in INVOICE_FIELDS])
    j = t.join(c, t["t_id"] == c["c_id"], "full_outer")
    take_change = F.col("t_id").isNull() | (F.col("c_id").isNotNull()
                                            & (F.col("c_last_updated_at") > F.col("t_last_updated_at")))
    return j.select(*[F.when(take_change, F.col(f"c_{f}")).otherwise(F.col(f"t_{f}")).alias(f)
                      for f in INVOICE_FIELDS])


def merge_items(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert: a change overwrites ``invoice_id`` and ``name`` or is inserted; rows without a
    change (including deleted items, which publish nothing) stay."""
    cols = ["id", "invoice_id", "name"]
    t = target.select(*[F.col(f).alias(f"t_{f}") for f in cols])
    c = changes.select(*[F.col(f).alias(f"c_{f}") for f in cols])
    j = t.join(c, t["t_id"] == c["c_id"], "full_outer")
    return j.select(*[F.when(F.col("c_id").isNotNull(), F.col(f"c_{f}")).otherwise(F.col(f"t_{f}")).alias(f)
                      for f in cols])


COPY_BUCKETS = 32


class TableCopy:
    """A copy of a table, stored in buckets by id.  A merge rewrites only the buckets it changes."""

    def __init__(self, spark: SparkSession, folder: str, source: DataFrame, buckets: int = COPY_BUCKETS):
        """``source`` fills the copy the first time."""
        self.buckets = buckets
        self.table = PartTable(spark, folder, source.schema, "bucket")
        if not self.table.slots():
            self.table.replace(self._placed(source), list(range(buckets)))

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.hash("id"), F.lit(self.buckets)).cast("long"))

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")

    def merge(self, changes: DataFrame, up_to_date: Column, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Merge rows into the copy and return it.

        ``up_to_date`` says of a stored row ``t`` and a change ``c`` with the same id that the change adds
        nothing.  ``merged`` combines the stored rows of some buckets with their changes.
        """
        new = self._placed(changes).alias("c").join(self.read().alias("t"), (F.col("t.id") == F.col("c.id")) & up_to_date, "left_anti")
        touched = [row.bucket for row in new.select("bucket").distinct().collect()]
        if touched:
            self.table.replace(self._placed(merged(self.table.read(touched).drop("bucket"), new.drop("bucket"))), touched)
        return self.read()


def invoice_table_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Keep a copy of the invoice table in sync by merging the invoice change records."""
    copy = TableCopy(spark, table_dir or new_run_dir(spark, "invoice-copy"), read_table(spark, tables_dir, "invoice").select(*INVOICE_FIELDS))
    return copy.merge(winning_changes(read_table(spark, tables_dir, "invoice_events"), INVOICE_FIELDS),
                      F.col("t.last_updated_at") >= F.col("c.last_updated_at"), merge_invoices)


def invoice_item_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Keep a copy of the item table in sync by merging the item change records."""
    columns = ["id", "invoice_id", "name"]
    copy = TableCopy(spark, table_dir or new_run_dir(spark, "item-copy"), read_table(spark, tables_dir, "invoice_item").select(*columns))
    return copy.merge(winning_changes(read_table(spark, tables_dir, "item_events"), ITEM_FIELDS).select(*columns),
                      (F.col("t.invoice_id") == F.col("c.invoice_id")) & (F.col("t.name") == F.col("c.name")), merge_items)


# ------------------------------------------------------------------- groups and names

def invoice_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item id to invoice id pairs from the item table and the item log, nulls skipped."""
    a = read_table(spark, tables_dir, "invoice_item").select(F.col("id").alias("item"), F.col("invoice_id").alias("inv"))
    b = read_table(spark, tables_dir, "item_events").select(F.col("value.id").alias("item"),
                                                           F.col("value.invoice_id").alias("inv"))
    return a.unionByName(b).where(F.col("item").isNotNull() & F.col("inv").isNotNull()).distinct()


def linked_invoice_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices linked (transitively) through items that appear under more than one invoice.

    Each shared item links its invoices to the least of them (a star, never all pairs); the
    groups are the connected components of those links.
    """
    links = invoice_links(spark, tables_dir)
    per_item = links.groupBy("item").agg(F.min("inv").alias("hub"), F.count_distinct("inv").alias("n"))
    shared = links.join(per_item.where(F.col("n") > 1), "item").where(F.col("inv") != F.col("hub")) \
        .select(F.col("inv").alias("src"), F.col("hub").alias("dst")).distinct()
    comp = connected_components(shared, "src", "dst")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(F.col("vertex").alias("invoice_id"),
                                                F.col("component").alias("group_id"), "group_size")


def item_name_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per normal form of their name (NFKC, case-folded, blanks collapsed, trimmed).

    Each distinct raw name is normalized once: names are counted per raw text first, so the
    Python step sees one row per distinct name, not per item.
    """
    items = read_table(spark, tables_dir, "invoice_item")
    per_raw = items.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    normed = per_raw.withColumn("name_norm", normalize_name("name"))
    return normed.groupBy("name_norm").agg(F.sum("n").alias("items"), F.count("name").alias("variants"))


# ------------------------------------------------------ result statements (DuckDB SQL)

TABLE_SCAN_SQL = "SELECT id, code, created_at, last_updated_at FROM invoice"

RESUME_MARKS_SQL = """
SELECT connector, arg_max(mark, (recorded_at, poll_id)) AS resume_mark,
  arg_max(mark, (recorded_at, poll_id)) IS NULL AS full_load, count(*) AS marks_stored
FROM (SELECT DISTINCT * FROM source_marks) GROUP BY connector
"""


def _resume(connector: str) -> str:
    return (f"(SELECT arg_max(mark, (recorded_at, poll_id)) FROM (SELECT DISTINCT * FROM source_marks) "
            f"WHERE connector = '{connector}')")


INVOICE_EXTRACT_SQL = f"""
SELECT id, code, created_at, last_updated_at FROM invoice
WHERE ({_resume(INVOICE_SOURCE)} IS NULL OR last_updated_at > {_resume(INVOICE_SOURCE)})
  AND last_updated_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
"""

ITEM_QUERY_EXTRACT_SQL = f"""
SELECT it.id, it.invoice_id, it.name, i.last_updated_at
FROM invoice_item it JOIN invoice i ON it.invoice_id = i.id
WHERE ({_resume(ITEM_SOURCE)} IS NULL OR i.last_updated_at > {_resume(ITEM_SOURCE)})
  AND i.last_updated_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
"""

TOPIC_ROUTES_SQL = """
SELECT 'source-mysql-invoice' AS topic, 'invoices-source' AS source, id FROM invoice
UNION ALL
SELECT 'source-mysql-invoice-item', 'invoice-items-source', id FROM invoice_item
"""

PUBLISHED_CHANGES_SQL = f"""
SELECT 'source-mysql-invoice' AS topic, id AS key, id, NULL AS invoice_id, NULL AS name, code, last_updated_at
FROM invoice
WHERE {_resume(INVOICE_SOURCE)} IS NULL OR last_updated_at > {_resume(INVOICE_SOURCE)}
UNION ALL
SELECT 'source-mysql-invoice-item', it.invoice_id, it.id, it.invoice_id, it.name, NULL, i.last_updated_at
FROM invoice_item it JOIN invoice i ON it.invoice_id = i.id
WHERE {_resume(ITEM_SOURCE)} IS NULL OR i.last_updated_at > {_resume(ITEM_SOURCE)}
"""

ITEMS_WITH_INVOICE_SQL = """
SELECT it.id AS item_id, it.invoice_id, it.name, i.code, i.created_at, i.last_updated_at
FROM invoice_item it JOIN invoice i ON it.invoice_id = i.id
"""

ITEM_QUERY_SQL = """
SELECT it.id, it.invoice_id, it.name, i.last_updated_at
FROM invoice_item it JOIN invoice i ON it.invoice_id = i.id
"""

INVOICE_RULE_VIOLATIONS_SQL = """
SELECT id, 'id_format' AS rule FROM invoice
WHERE NOT coalesce(regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
UNION ALL SELECT id, 'code_empty' FROM invoice WHERE code IS NULL OR trim(code) = ''
UNION ALL SELECT id, 'code_length' FROM invoice WHERE length(code) > 255
UNION ALL SELECT id, 'time_order' FROM invoice WHERE last_updated_at < created_at
UNION ALL SELECT id, 'null_time' FROM invoice WHERE created_at IS NULL OR last_updated_at IS NULL
"""

ORPHAN_ITEMS_SQL = """
SELECT id, invoice_id, name FROM invoice_item it
WHERE NOT EXISTS (SELECT 1 FROM invoice i WHERE i.id = it.invoice_id)
"""

UNPUBLISHED_ITEMS_SQL = """
SELECT id, invoice_id, name FROM invoice_item it
WHERE NOT EXISTS (SELECT 1 FROM item_events e WHERE e.value.id = it.id)
"""

UNPUBLISHED_INVOICE_VERSIONS_SQL = """
SELECT i.id, i.last_updated_at,
  (SELECT max(e.value.last_updated_at) FROM invoice_events e WHERE e.value.id = i.id) AS published
FROM invoice i
WHERE NOT EXISTS (SELECT 1 FROM invoice_events e
                  WHERE e.value.id = i.id AND e.value.last_updated_at = i.last_updated_at)
"""

DOCUMENT_COMPLETENESS_SQL = """
WITH t AS (SELECT invoice_id, count(*) AS n FROM invoice_item GROUP BY invoice_id),
p AS (
  SELECT i.id, count(DISTINCT e.value.id) AS n
  FROM invoice i JOIN item_events e
    ON e.value.invoice_id = i.id AND e.value.last_updated_at = i.last_updated_at
  GROUP BY i.id
)
SELECT i.id, coalesce(t.n, 0) AS table_items, coalesce(p.n, 0) AS published_items,
  coalesce(t.n, 0) = coalesce(p.n, 0) AS complete
FROM invoice i LEFT JOIN t ON t.invoice_id = i.id LEFT JOIN p ON p.id = i.id
"""

INVOICE_UPSERT_SQL = """
WITH c AS (
  SELECT value.id AS id, arg_max(value, (value.last_updated_at, ts, "partition", "offset")) AS v
  FROM invoice_events
  WHERE key IS NOT NULL AND value.id IS NOT NULL AND value.code IS NOT NULL
    AND value.created_at IS NOT NULL AND value.last_updated_at IS NOT NULL
  GROUP BY value.id
)
SELECT coalesce(t.id, c.id) AS id,
  CASE WHEN t.id IS NULL OR (c.id IS NOT NULL AND c.v.last_updated_at > t.last_updated_at) THEN c.v.code ELSE t.code END AS code,
  CASE WHEN t.id IS NULL OR (c.id IS NOT NULL AND c.v.last_updated_at > t.last_updated_at) THEN c.v.created_at ELSE t.created_at END AS created_at,
  CASE WHEN t.id IS NULL OR (c.id IS NOT NULL AND c.v.last_updated_at > t.last_updated_at) THEN c.v.last_updated_at ELSE t.last_updated_at END AS last_updated_at
FROM invoice t FULL OUTER JOIN c ON t.id = c.id
"""

ITEM_UPSERT_SQL = """
WITH c AS (
  SELECT value.id AS id, arg_max(value, (value.last_updated_at, ts, "partition", "offset")) AS v
  FROM item_events
  WHERE key IS NOT NULL AND value.id IS NOT NULL AND value.invoice_id IS NOT NULL
    AND value.name IS NOT NULL AND value.last_updated_at IS NOT NULL
  GROUP BY value.id
)
SELECT coalesce(c.id, t.id) AS id,
  CASE WHEN c.id IS NOT NULL THEN c.v.invoice_id ELSE t.invoice_id END AS invoice_id,
  CASE WHEN c.id IS NOT NULL THEN c.v.name ELSE t.name END AS name
FROM invoice_item t FULL OUTER JOIN c ON t.id = c.id
"""

LINKED_INVOICE_GROUPS_SQL = """
WITH RECURSIVE l AS (
  SELECT DISTINCT item, inv FROM (
    SELECT id AS item, invoice_id AS inv FROM invoice_item
    UNION ALL SELECT value.id, value.invoice_id FROM item_events
  ) WHERE item IS NOT NULL AND inv IS NOT NULL
), e AS (
  SELECT DISTINCT a.inv AS x, b.inv AS y FROM l a JOIN l b ON a.item = b.item AND a.inv <> b.inv
), r(v, c) AS (
  SELECT x, x FROM e
  UNION
  SELECT r.v, e.y FROM r JOIN e ON r.c = e.x
), g AS (SELECT v, min(c) AS grp FROM r GROUP BY v)
SELECT v AS invoice_id, grp AS group_id, count(*) OVER (PARTITION BY grp) AS group_size FROM g
"""
