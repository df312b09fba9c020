"""The invoice event log: invoice records left-joined to item records within one second,
merged per invoice and one-second window into nested documents.

``build_documents`` is the batch pipeline.  The plan has one shuffle per input (on
``(key, time bucket)``); the join, the window aggregation and the document fold all run on
that partitioning.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import empty_items, epoch_millis
from tallyline.operators.fold import changelog_versions, fold_join_rows, merge_documents
from tallyline.operators.joins import (BUCKET_MS, JOIN_BOUND_MS, attach_child,
                                       interval_left_join)
from tallyline.operators.ordering import max_of_earlier
from tallyline.operators.records import observe_stage
from tallyline.schemas import DOCUMENT_FIELDS, INVOICE_EVENT, ITEM_EVENT, LOG_PARTITIONS, OUTPUT_TOPIC
from tallyline.session import new_run_dir
from tallyline.sources.topics import read_topic, require_fields, unique_records, write_topic

DOCUMENT_COLUMNS = ["key", "window_start", "id", "code", "items", "created_at", "last_updated_at"]


def read_change_topics(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both change topics, checked against their declared record schemas."""
    inv = require_fields(read_topic(spark, tables_dir, "invoice_events"), INVOICE_EVENT, "invoice_events")
    items = require_fields(read_topic(spark, tables_dir, "item_events"), ITEM_EVENT, "item_events")
    return inv, items


def join_rows(invoices: DataFrame, items: DataFrame, window_on: str = "join_ts",
              bound_ms: int = JOIN_BOUND_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Interval left join of invoice records to item records (see ``operators.joins``)."""
    return interval_left_join(invoices, items, bound_ms=bound_ms, bucket_ms=bucket_ms, window_on=window_on)


def build_documents(invoices: DataFrame, items: DataFrame, window_on: str = "join_ts",
                    bound_ms: int = JOIN_BOUND_MS, bucket_ms: int = BUCKET_MS,
                    item_id_from: str = "parent") -> DataFrame:
    """One document per key and one-second window (columns ``DOCUMENT_COLUMNS``)."""
    rows = join_rows(invoices, items, window_on, bound_ms, bucket_ms)
    docs = fold_join_rows(rows, ["key", "bucket", "window_start"], item_id_from=item_id_from)
    return docs.select(*DOCUMENT_COLUMNS)


def documents_as_records(docs: DataFrame) -> DataFrame:
    """Output topic records: key = invoice id (the window leaves the key), value = document."""
    return docs.select(
        F.lit(OUTPUT_TOPIC).alias("topic"), "key", "window_start",
        F.struct("id", "code", "items", "created_at", "last_updated_at").alias("value"))


def select_key(docs: DataFrame) -> DataFrame:
    """Replace the windowed key by the plain invoice id; a split key gives two records."""
    return docs.select("key", "id", "code", "items", "created_at", "last_updated_at")


def write_event_log(docs: DataFrame, path: str, mode: str = "append") -> None:
    write_topic(documents_as_records(docs), path, mode=mode)


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("key", "window_start", "value.*")


# ---------------------------------------------------------------- jobs of (spark, tables_dir)

def invoice_event_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the documents, write them to the ``invoices-event-log`` topic folder, and return
    the log as written.  Each run writes its own subfolder and returns only that."""
    inv, items = read_change_topics(spark, tables_dir)
    out = f"{output_dir or new_run_dir(spark, 'event-log') + '/' + OUTPUT_TOPIC}/run={uuid.uuid4().hex}"
    write_event_log(build_documents(inv, items), out)
    return read_event_log(spark, out).select(*DOCUMENT_COLUMNS)


def switch_readers(spark: SparkSession, log_home: str, location: str) -> None:
    """Make ``location`` the log that ``read_current_log`` opens."""
    spark.createDataFrame([(location, time.time_ns())], "location string, switched long") \
        .write.mode("append").parquet(f"{log_home}/current")


def read_current_log(spark: SparkSession, log_home: str) -> DataFrame:
    """The log that readers were last switched to."""
    newest = spark.read.parquet(f"{log_home}/current").agg(F.max_by("location", "switched")).first()[0]
    return read_event_log(spark, newest)


def reindex_event_log(spark: SparkSession, tables_dir: str, log_home: str | None = None) -> DataFrame:
    """Rebuild the whole log from the full history of both topics into a new folder under
    ``log_home``, then switch readers to it.  Older logs stay untouched."""
    inv, items = read_change_topics(spark, tables_dir)
    home = log_home or new_run_dir(spark, "reindex")
    out = f"{home}/{OUTPUT_TOPIC}/build={uuid.uuid4().hex}"
    write_event_log(build_documents(inv, items), out, mode="errorifexists")
    switch_readers(spark, home, out)
    return read_current_log(spark, home).select(*DOCUMENT_COLUMNS)


def invoice_event_log_child_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log with each item's own id, where published documents repeat the invoice's."""
    inv, items = read_change_topics(spark, tables_dir)
    return build_documents(inv, items, item_id_from="child")


def publish_event_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the documents as full topic records (``topic, partition, offset, key, ts, value``),
    which compaction, merging and backup read like any other topic.

    A record's time is the latest join time in its document.  Documents are laid out by time
    before they get their offsets, so offsets rise with time in every partition.
    """
    docs = fold_join_rows(join_rows(*read_change_topics(spark, tables_dir)), ["key", "bucket", "window_start"])
    records = docs.orderBy("ts", "key").select(
        F.lit(OUTPUT_TOPIC).alias("topic"), F.pmod(F.hash("key"), F.lit(LOG_PARTITIONS)).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), "key", "ts", F.struct(*DOCUMENT_FIELDS).alias("value"))
    out = f"{output_dir or new_run_dir(spark, 'published-log')}/{OUTPUT_TOPIC}"
    write_topic(records, out, mode="errorifexists")
    return spark.read.parquet(out).select("topic", "partition", "offset", "key", "ts", "value.*")


def interval_left_join_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join rows: each matched invoice/item pair and each unmatched invoice record, with
    both positions, both record times and the join time."""
    inv, items = read_change_topics(spark, tables_dir)
    return join_rows(inv, items).select(
        "key", "p_partition", "p_offset", "c_partition", "c_offset",
        F.col("p_ts").alias("parent_ts"), F.col("c_ts").alias("child_ts"), "join_ts")


def attach_child_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document each join row contributes: the invoice header with ``[]`` or one item."""
    inv, items = read_change_topics(spark, tables_dir)
    return attach_child(join_rows(inv, items))


def unmatched_parent_emit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice records with no item record within the bound, each once, with ``items = []``."""
    inv, items = read_change_topics(spark, tables_dir)
    rows = join_rows(inv, items)
    return rows.where(F.col("c_ts").isNull()).select(
        F.col("p_partition").alias("partition"), F.col("p_offset").alias("offset"), "key",
        F.col("p_ts").alias("ts"), F.col("p_value.code").alias("code"), empty_items().alias("items"))


def group_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join rows grouped by invoice key: size, matches and time span per key."""
    inv, items = read_change_topics(spark, tables_dir)
    return join_rows(inv, items).groupBy("key").agg(
        F.count(F.lit(1)).alias("join_rows"),
        F.count("c_ts").alias("matched"),
        F.min("join_ts").alias("first_join_ts"),
        F.max("join_ts").alias("last_join_ts"))


def changelog_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every intermediate version of each document, one per join row."""
    inv, items = read_change_topics(spark, tables_dir)
    versions = changelog_versions(join_rows(inv, items), ["key", "bucket", "window_start"])
    return versions.select("key", "window_start", "version", "id", "code", "items",
                           "created_at", "last_updated_at")


def invoice_event_log_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat form of the documents: one row per item with its 0-based position; a document
    without items gives one row with null position and item."""
    inv, items = read_change_topics(spark, tables_dir)
    docs = build_documents(inv, items)
    return docs.select(
        "key", epoch_millis("window_start").alias("window_ms"),
        F.posexplode_outer("items").alias("pos", "item"), "code",
        epoch_millis("created_at").alias("created_ms"),
        epoch_millis("last_updated_at").alias("updated_ms"),
    ).select("key", "window_ms", F.col("pos").cast("int").alias("pos"),
             F.col("item.id").alias("item_id"), F.col("item.name").alias("item_name"),
             "code", "created_ms", "updated_ms")


def invoice_event_log_parent_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents windowed on the parent record's time, so one version never splits."""
    inv, items = read_change_topics(spark, tables_dir)
    return build_documents(inv, items, window_on="parent")


def select_key_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as written to the output topic: keyed by invoice id, window dropped."""
    inv, items = read_change_topics(spark, tables_dir)
    return select_key(build_documents(inv, items))


def split_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose key also has a document starting exactly one second later.

    Both windows of a split sit in the same key, so the self-join runs on ``key``; the time
    equality keeps each group's comparisons to adjacent seconds.
    """
    inv, items = read_change_topics(spark, tables_dir)
    docs = build_documents(inv, items).select("key", "window_start", F.size("items").alias("n"))
    nxt = docs.select(F.col("key").alias("k2"),
                      (F.col("window_start") - F.expr("INTERVAL 1 SECOND")).alias("w2"),
                      F.col("n").alias("items_next"))
    return docs.join(nxt, (docs["key"] == nxt["k2"]) & (docs["window_start"] == nxt["w2"]), "inner") \
        .select("key", "window_start", F.col("n").cast("int").alias("items_here"),
                F.col("items_next").cast("int").alias("items_next"))


# --------------------------------------------------------------- monitoring of the join

def tap_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records passing the four observed stages: invoices in, items in, join rows, documents.

    The input stages count distinct records (invalid ones included); the join and output
    stages are observed on the running pipeline while its documents are written.
    """
    inv, items = read_change_topics(spark, tables_dir)
    rows, joined = observe_stage(join_rows(inv, items), "joined")
    docs = fold_join_rows(rows, ["key", "bucket", "window_start"]).select(*DOCUMENT_COLUMNS)
    docs, out = observe_stage(docs, "documents_out")
    docs.write.format("noop").mode("overwrite").save()
    inputs = [("invoices_in", inv), ("items_in", items)]
    counts = [(stage, df.select("topic", "partition", "offset").distinct().count()) for stage, df in inputs]
    counts += [("joined", joined.get["records"]), ("documents_out", out.get["records"])]
    return spark.createDataFrame(counts, "stage string, records bigint")


def join_match_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of parent time: parents, matched parents, pairs, pairs exactly on the bound,
    and parents left alone."""
    inv, items = read_change_topics(spark, tables_dir)
    rows = join_rows(inv, items)
    gap = F.abs(F.unix_millis("c_ts") - F.unix_millis("p_ts"))
    per_parent = rows.groupBy("key", "p_partition", "p_offset", "p_ts").agg(
        F.count("c_ts").alias("pairs"), F.count(F.when(gap == JOIN_BOUND_MS, 1)).alias("on_bound"))
    return per_parent.groupBy(F.date_trunc("hour", "p_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("parents"),
        F.count(F.when(F.col("pairs") > 0, 1)).alias("matched_parents"),
        F.sum("pairs").alias("pairs"),
        F.sum("on_bound").alias("pairs_on_bound"),
        F.count(F.when(F.col("pairs") == 0, 1)).alias("unmatched_parents"))


QUANTILE_ACCURACY = 10_000


def approx_join_gap_quantiles(spark: SparkSession, tables_dir: str,
                              qs=(0.01, 0.1, 0.5, 0.9, 0.99)) -> DataFrame:
    """Quantiles of ``c.ts - p.ts`` (ms) over matched pairs, from a mergeable quantile sketch
    (rank error about 1 / ``QUANTILE_ACCURACY``)."""
    inv, items = read_change_topics(spark, tables_dir)
    gaps = join_rows(inv, items).where(F.col("c_ts").isNotNull()) \
        .select((F.unix_millis("c_ts") - F.unix_millis("p_ts")).alias("gap"))
    est = gaps.agg(F.percentile_approx("gap", list(qs), QUANTILE_ACCURACY).alias("v"))
    return est.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                             F.col("v").alias("g"))).alias("z")) \
        .select(F.col("z.q").alias("q"), F.col("z.g").cast("long").alias("gap_ms"))


def approx_items_per_document_quantiles(spark: SparkSession, tables_dir: str,
                                        qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile of items per document, from a quantile sketch."""
    inv, items = read_change_topics(spark, tables_dir)
    sizes = build_documents(inv, items).select(F.size("items").alias("n"))
    est = sizes.agg(F.percentile_approx("n", list(qs), QUANTILE_ACCURACY).alias("v"))
    return est.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                             F.col("v").alias("n"))).alias("z")) \
        .select(F.col("z.q").alias("q"), F.col("z.n").cast("long").alias("value"))


# ------------------------------------------------------- windows that close without grace

def with_clock(records: DataFrame) -> DataFrame:
    """Each record once, its value extended by ``clock``: the greatest time before it in its
    log partition, null for the first record."""
    clocked = max_of_earlier(unique_records(records), ["topic", "partition"], "offset", "ts", "_clock")
    return clocked.withColumn("value", F.col("value").withField("clock", F.col("_clock"))).drop("_clock")


def late_drop_documents(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Documents as windows without grace would leave them.

    The clock of an item record is the greatest time before it in its log partition.  A pair
    whose window ended at or before its item's clock came too late and is dropped; an invoice
    record without any match is always kept.
    """
    rows = join_rows(invoices, with_clock(items))
    clock, window_end = F.col("c_value.clock"), F.col("window_start") + F.expr("INTERVAL 1 SECOND")
    kept = rows.where(clock.isNull() | (window_end > clock))
    return fold_join_rows(kept, ["key", "bucket", "window_start"]).select(*DOCUMENT_COLUMNS)


def invoice_event_log_late_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log without the pairs whose one-second window had closed before they came."""
    inv, items = read_change_topics(spark, tables_dir)
    return late_drop_documents(inv, items)


def late_drop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of join time: join rows, those that windows without grace drop because the
    clock of either record had reached the window's end, and the least grace period in
    milliseconds that keeps them all."""
    inv, items = read_change_topics(spark, tables_dir)
    rows = join_rows(with_clock(inv), with_clock(items))
    late = F.unix_micros(F.greatest("p_value.clock", "c_value.clock")) - F.unix_micros("window_start") - 1_000_000
    return rows.select(F.date_trunc("hour", "join_ts").alias("hour"), F.when(late >= 0, late).alias("late")) \
        .groupBy("hour").agg(
            F.count(F.lit(1)).alias("join_rows"), F.count("late").alias("dropped"),
            F.coalesce(F.floor(F.max("late") / 1000) + 1, F.lit(0)).cast("long").alias("grace_ms"))


# --------------------------------------------------------------- folding the output log

def merge_items_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold all output-log records of each key into one document with the merge rule
    (first non-empty record whole, then each later non-empty record's first item), records
    taken in ``ts, partition, offset`` order."""
    docs = read_topic(spark, tables_dir, "invoice_documents")
    return merge_documents(docs, ["key"], ["ts", "partition", "offset"])


# ------------------------------------------------------ result statements (DuckDB SQL)
# Plain SQL statements of what the jobs above return, over the tables registered as views
# under their own names.  Tests compare each job with its statement.

JOIN_ROWS_CTE = """
WITH p AS (
  SELECT DISTINCT ON (topic, "partition", "offset") key, "partition", "offset", ts, value
  FROM invoice_events
  WHERE key IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND value.id IS NOT NULL
    AND value.code IS NOT NULL AND value.created_at IS NOT NULL AND value.last_updated_at IS NOT NULL
), c AS (
  SELECT DISTINCT ON (topic, "partition", "offset") key, "partition", "offset", ts, value
  FROM item_events
  WHERE key IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND value.id IS NOT NULL
    AND value.invoice_id IS NOT NULL AND value.name IS NOT NULL AND value.last_updated_at IS NOT NULL
), j AS (
  SELECT p.key, p."partition" AS p_partition, p."offset" AS p_offset, p.ts AS p_ts, p.value AS p_value,
         c."partition" AS c_partition, c."offset" AS c_offset, c.ts AS c_ts, c.value AS c_value,
         CASE WHEN c.ts IS NULL OR c.ts < p.ts THEN p.ts ELSE c.ts END AS join_ts
  FROM p LEFT JOIN c
    ON p.key = c.key AND c.ts >= p.ts - INTERVAL 1 SECOND AND c.ts <= p.ts + INTERVAL 1 SECOND
)
"""

DOCUMENTS_CTE = JOIN_ROWS_CTE + """
, d AS (
  SELECT key, date_trunc('second', join_ts) AS window_start,
    coalesce(
      list(p_value ORDER BY join_ts, c_ts, c_partition, c_offset, p_ts, p_partition, p_offset)
        FILTER (WHERE c_ts IS NOT NULL)[1],
      list(p_value ORDER BY join_ts DESC, c_ts DESC, c_partition DESC, c_offset DESC,
                            p_ts DESC, p_partition DESC, p_offset DESC)[1]) AS h,
    coalesce(
      list({'id': p_value.id, 'name': c_value.name}
           ORDER BY join_ts, c_ts, c_partition, c_offset, p_ts, p_partition, p_offset)
        FILTER (WHERE c_ts IS NOT NULL),
      []::STRUCT(id VARCHAR, name VARCHAR)[]) AS items
  FROM j GROUP BY key, date_trunc('second', join_ts)
)
"""

LATE_DROPS_PER_HOUR_SQL = JOIN_ROWS_CTE + """
, u AS (
  SELECT DISTINCT topic, "partition", "offset", ts FROM invoice_events
  UNION ALL SELECT DISTINCT topic, "partition", "offset", ts FROM item_events
), t AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM u
), l AS (
  SELECT join_ts, epoch_ms(greatest(a.clock, b.clock)) - epoch_ms(date_trunc('second', join_ts)) - 1000 AS late
  FROM j JOIN t a ON a.topic = 'source-mysql-invoice' AND a."partition" = p_partition AND a."offset" = p_offset
    LEFT JOIN t b ON b.topic = 'source-mysql-invoice-item' AND b."partition" = c_partition AND b."offset" = c_offset
)
SELECT date_trunc('hour', join_ts) AS hour, count(*) AS join_rows, count(*) FILTER (WHERE late >= 0) AS dropped,
  coalesce(max(late) FILTER (WHERE late >= 0) + 1, 0) AS grace_ms
FROM l GROUP BY 1
"""

INTERVAL_LEFT_JOIN_SQL = JOIN_ROWS_CTE + """
SELECT key, p_partition, p_offset, c_partition, c_offset, p_ts AS parent_ts, c_ts AS child_ts, join_ts FROM j
"""

ATTACH_CHILD_SQL = JOIN_ROWS_CTE + """
SELECT p_partition, p_offset, c_partition, c_offset, key, p_value.id AS id, p_value.code AS code,
  CASE WHEN c_ts IS NULL THEN []::STRUCT(id VARCHAR, name VARCHAR)[]
       ELSE [{'id': p_value.id, 'name': c_value.name}] END AS items,
  p_value.created_at AS created_at, p_value.last_updated_at AS last_updated_at
FROM j
"""

UNMATCHED_PARENTS_SQL = JOIN_ROWS_CTE + """
SELECT p_partition AS "partition", p_offset AS "offset", key, p_ts AS ts, p_value.code AS code,
  []::STRUCT(id VARCHAR, name VARCHAR)[] AS items
FROM j WHERE c_ts IS NULL
"""

JOIN_ROWS_PER_KEY_SQL = JOIN_ROWS_CTE + """
SELECT key, count(*) AS join_rows, count(c_ts) AS matched, min(join_ts) AS first_join_ts,
  max(join_ts) AS last_join_ts
FROM j GROUP BY key
"""

INVOICE_EVENT_LOG_SQL = DOCUMENTS_CTE + """
SELECT key, window_start, h.id AS id, h.code AS code, items, h.created_at AS created_at,
  h.last_updated_at AS last_updated_at
FROM d
"""

EVENT_LOG_ITEMS_SQL = DOCUMENTS_CTE + """
, e AS (
  SELECT d.*, u.pos, u.item FROM d,
    LATERAL (SELECT generate_subscripts(d.items, 1) - 1 AS pos, unnest(d.items) AS item) u
)
SELECT key, epoch_ms(window_start) AS window_ms, CAST(pos AS INTEGER) AS pos, item.id AS item_id,
  item.name AS item_name, h.code AS code, epoch_ms(h.created_at) AS created_ms,
  epoch_ms(h.last_updated_at) AS updated_ms
FROM e
UNION ALL
SELECT key, epoch_ms(window_start), NULL, NULL, NULL, h.code, epoch_ms(h.created_at),
  epoch_ms(h.last_updated_at)
FROM d WHERE len(items) = 0
"""

PARENT_WINDOW_EVENT_LOG_SQL = JOIN_ROWS_CTE + """
SELECT key, date_trunc('second', p_ts) AS window_start,
  coalesce(
    list(p_value ORDER BY join_ts, c_ts, c_partition, c_offset, p_ts, p_partition, p_offset)
      FILTER (WHERE c_ts IS NOT NULL)[1],
    list(p_value ORDER BY join_ts DESC, c_ts DESC, c_partition DESC, c_offset DESC,
                          p_ts DESC, p_partition DESC, p_offset DESC)[1]).id AS id,
  coalesce(
    list(p_value ORDER BY join_ts, c_ts, c_partition, c_offset, p_ts, p_partition, p_offset)
      FILTER (WHERE c_ts IS NOT NULL)[1],
    list(p_value ORDER BY join_ts DESC, c_ts DESC, c_partition DESC, c_offset DESC,
                          p_ts DESC, p_partition DESC, p_offset DESC)[1]).code AS code,
  coalesce(
    list({'id': p_value.id, 'name': c_value.name}
         ORDER BY join_ts, c_ts, c_partition, c_offset, p_ts, p_partition, p_offset)
      FILTER (WHERE c_ts IS NOT NULL),
    []::STRUCT(id VARCHAR, name VARCHAR)[]) AS items,
  coalesce(
    list(p_value ORDER BY join_ts, c_ts, c_partition, c_offset, p_ts, p_partition, p_offset)
      FILTER (WHERE c_ts IS NOT NULL)[1],
    list(p_value ORDER BY join_ts DESC, c_ts DESC, c_partition DESC, c_offset DESC,
                          p_ts DESC, p_partition DESC, p_offset DESC)[1]).created_at AS created_at,
  coalesce(
    list(p_value ORDER BY join_ts, c_ts, c_partition, c_offset, p_ts, p_partition, p_offset)
      FILTER (WHERE c_ts IS NOT NULL)[1],
    list(p_value ORDER BY join_ts DESC, c_ts DESC, c_partition DESC, c_offset DESC,
                          p_ts DESC, p_partition DESC, p_offset DESC)[1]).last_updated_at AS last_updated_at
FROM j GROUP BY key, date_trunc('second', p_ts)
"""

SELECT_KEY_SQL = DOCUMENTS_CTE + """
SELECT key, h.id AS id, h.code AS code, items, h.created_at AS created_at,
  h.last_updated_at AS last_updated_at
FROM d
"""

SPLIT_DOCUMENTS_SQL = DOCUMENTS_CTE + """
SELECT a.key, a.window_start, CAST(len(a.items) AS INTEGER) AS items_here,
  CAST(len(b.items) AS INTEGER) AS items_next
FROM d a JOIN d b ON a.key = b.key AND b.window_start = a.window_start + INTERVAL 1 SECOND
"""

CHANGELOG_VERSIONS_SQL = JOIN_ROWS_CTE + """
, r AS (
  SELECT *, date_trunc('second', join_ts) AS window_start,
    row_number() OVER w AS version,
    first(CASE WHEN c_ts IS NOT NULL THEN p_value END IGNORE NULLS) OVER w AS fm,
    list(CASE WHEN c_ts IS NOT NULL THEN {'id': p_value.id, 'name': c_value.name} END) OVER w AS raw_items
  FROM j
  WINDOW w AS (PARTITION BY key, date_trunc('second', join_ts)
               ORDER BY join_ts, c_ts NULLS FIRST, c_partition NULLS FIRST, c_offset NULLS FIRST,
                        p_ts, p_partition, p_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT key, window_start, CAST(version AS INTEGER) AS version, coalesce(fm, p_value).id AS id,
  coalesce(fm, p_value).code AS code, list_filter(raw_items, lambda x: x IS NOT NULL) AS items,
  coalesce(fm, p_value).created_at AS created_at,
  coalesce(fm, p_value).last_updated_at AS last_updated_at
FROM r
"""

MATCH_QUALITY_SQL = JOIN_ROWS_CTE + """
, pp AS (
  SELECT key, p_partition, p_offset, p_ts, count(c_ts) AS pairs,
    count(*) FILTER (WHERE abs(epoch_ms(c_ts) - epoch_ms(p_ts)) = 1000) AS on_bound
  FROM j GROUP BY ALL
)
SELECT date_trunc('hour', p_ts) AS hour, count(*) AS parents,
  count(*) FILTER (WHERE pairs > 0) AS matched_parents, sum(pairs) AS pairs,
  sum(on_bound) AS pairs_on_bound, count(*) FILTER (WHERE pairs = 0) AS unmatched_parents
FROM pp GROUP BY ALL
"""

STAGE_COUNTS_SQL = DOCUMENTS_CTE + """
SELECT 'invoices_in' AS stage, (SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM invoice_events)) AS records
UNION ALL SELECT 'items_in', (SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM item_events))
UNION ALL SELECT 'joined', (SELECT count(*) FROM j)
UNION ALL SELECT 'documents_out', (SELECT count(*) FROM d)
"""

MERGED_LOG_RECORDS_SQL = """
WITH r AS (
  SELECT key, ts, "partition", "offset", value, coalesce(len(value.items), 0) > 0 AS ne FROM invoice_documents
), f AS (
  SELECT key,
    list(value ORDER BY ts, "partition", "offset") FILTER (WHERE ne) AS nes,
    list(value ORDER BY ts DESC, "partition" DESC, "offset" DESC)[1] AS last_value
  FROM r GROUP BY key
)
SELECT key,
  coalesce(nes[1], last_value).id AS id, coalesce(nes[1], last_value).code AS code,
  CASE WHEN nes IS NULL THEN []::STRUCT(id VARCHAR, name VARCHAR)[]
       ELSE list_concat(nes[1].items, list_transform(nes[2:], lambda v: v.items[1])) END AS items,
  coalesce(nes[1], last_value).created_at AS created_at,
  coalesce(nes[1], last_value).last_updated_at AS last_updated_at
FROM f
"""
