"""Jobs over the keyed change logs and the output log: windows, lateness, versions,
compaction, flattening, sketches and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import empty_items, epoch_millis, second_window_start
from tallyline.operators.ordering import max_of_earlier, neighbour
from tallyline.operators.sessions import gap_sessions
from tallyline.schemas import (INVOICE_FIELDS, INVOICE_RECORD, ITEM_FIELDS, ITEM_RECORD)
from tallyline.session import new_run_dir
from tallyline.sources.topics import read_topic, unique_records, value_complete


def _events(spark, tables_dir, name):
    return read_topic(spark, tables_dir, name)


# ------------------------------------------------------------------------ windows and lateness

def tumbling_window(spark: SparkSession, tables_dir: str, size_ms: int = 1000) -> DataFrame:
    """Item records per key and epoch-aligned window ``[s, s + size)`` of record time."""
    items = unique_records(_events(spark, tables_dir, "item_events")).where(F.col("key").isNotNull())
    start = second_window_start("ts", size_ms)
    return (items.groupBy("key", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select("key", "window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {size_ms} MILLISECONDS")).alias("window_end"),
                    "records"))


def stream_time_before(records: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add ``stream_time``: the greatest ``ts`` of the partition's earlier records in offset
    order, the clock a zero-grace window uses."""
    return max_of_earlier(records, partition_cols, "offset", "ts", "stream_time")


def late_record_drop(spark: SparkSession, tables_dir: str, size_ms: int = 1000) -> DataFrame:
    """Flag item records a zero-grace window would reject: their window ended at or before
    the stream time of their partition when they arrived."""
    items = unique_records(_events(spark, tables_dir, "item_events")).select("partition", "offset", "ts")
    timed = stream_time_before(items, ["partition"])
    window_end = second_window_start("ts", size_ms) + F.expr(f"INTERVAL {size_ms} MILLISECONDS")
    return timed.select("partition", "offset", "ts",
                        F.coalesce(window_end <= F.col("stream_time"), F.lit(False)).alias("late"))


def stream_lag_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-order arrival per topic partition: how many records arrived after newer ones
    and by how much (milliseconds)."""
    recs = unique_records(_events(spark, tables_dir, "invoice_events")).select("topic", "partition", "offset", "ts") \
        .unionByName(unique_records(_events(spark, tables_dir, "item_events")).select("topic", "partition", "offset", "ts"))
    timed = max_of_earlier(recs, ["topic", "partition"], "offset", "ts", "stream_time")
    lag = epoch_millis("stream_time") - epoch_millis("ts")
    late = F.col("stream_time").isNotNull() & (lag > 0)
    return timed.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(late, 1)).alias("late_records"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0)).cast("long").alias("max_lag_ms"),
        F.count(F.when(late & (lag > 1000), 1)).alias("late_past_1s"))


# ------------------------------------------------------------------- versions and compaction

def dedupe_redelivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivery (equal key, ts and value, nulls equal): the first copy by
    partition, then offset."""
    ev = _events(spark, tables_dir, "invoice_events")
    first = ev.groupBy("key", "ts", "value").agg(F.min(F.struct("partition", "offset")).alias("_pos"))
    return first.select(F.col("_pos.partition").alias("partition"), F.col("_pos.offset").alias("offset"),
                        "key", "ts", *[F.col(f"value.{f}").alias(f) for f in INVOICE_FIELDS])


def latest_invoice_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice topic read as a table: the latest version of each key."""
    ev = _events(spark, tables_dir, "invoice_events").where(F.col("key").isNotNull())
    order = F.struct(F.col("value.last_updated_at").alias("lu"), "ts", "partition", "offset")
    rec = F.struct(*[F.col(f"value.{f}").alias(f) for f in INVOICE_FIELDS], "ts")
    agg = ev.groupBy("key").agg(F.max_by(rec, order).alias("r"),
                                F.count_distinct("value.last_updated_at").alias("versions"))
    return agg.select("key", *[F.col(f"r.{f}").alias(f) for f in INVOICE_FIELDS], F.col("r.ts").alias("ts"),
                      "versions")


def latest_item_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item topic read as a table: the latest published state of each item id."""
    ev = _events(spark, tables_dir, "item_events").where(F.col("value.id").isNotNull())
    order = F.struct(F.col("value.last_updated_at").alias("lu"), "ts", "partition", "offset")
    agg = ev.groupBy(F.col("value.id").alias("id")).agg(F.max_by("value", order).alias("v"))
    return agg.select("id", F.col("v.invoice_id").alias("invoice_id"), F.col("v.name").alias("name"),
                      F.col("v.last_updated_at").alias("last_updated_at"))


def compact_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic compaction of the output log: the newest record of each key."""
    docs = _events(spark, tables_dir, "invoice_documents")
    agg = docs.groupBy("key").agg(F.max_by(F.struct("ts", "value"), F.struct("ts", "partition", "offset")).alias("r"))
    return agg.select("key", F.col("r.ts").alias("ts"), F.col("r.value.id").alias("id"),
                      F.col("r.value.code").alias("code"), F.col("r.value.items").alias("items"),
                      F.col("r.value.created_at").alias("created_at"),
                      F.col("r.value.last_updated_at").alias("last_updated_at"))


def explode_document_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of each output record, with its 0-based position."""
    docs = _events(spark, tables_dir, "invoice_documents")
    return docs.select("partition", "offset", "key", F.posexplode("value.items").alias("pos", "item")) \
        .select("partition", "offset", "key", F.col("pos").cast("int").alias("pos"),
                F.col("item.id").alias("item_id"), F.col("item.name").alias("item_name"))


def invoice_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per change of an invoice's code between successive versions."""
    ev = _events(spark, tables_dir, "invoice_events")
    ok = F.col("key").isNotNull() & value_complete(INVOICE_FIELDS)
    versions = ev.where(ok).groupBy(F.col("value.id").alias("id"), F.col("value.last_updated_at").alias("lu")) \
        .agg(F.min_by("value.code", F.struct("partition", "offset")).alias("code"))
    return neighbour(versions, "id", ["lu"], "code", "before").where("before.code != code") \
        .select("id", F.col("lu").alias("changed_at"), F.col("before.code").alias("old_code"),
                F.col("code").alias("new_code"))


def invoice_update_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Each invoice's published changes grouped into activity sessions: a gap longer than
    ``gap_seconds`` starts a new session (a gap of exactly that long stays in the session).
    Computed per day of record time, so a busy invoice is spread over many tasks."""
    ev = unique_records(_events(spark, tables_dir, "invoice_events")).where(F.col("key").isNotNull())
    return gap_sessions(ev, "key", "ts", gap_seconds)


# -------------------------------------------------------------------------- record transforms

def value_to_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item records with a structured key built from the value's ``invoice_id``."""
    ev = _events(spark, tables_dir, "item_events")
    return ev.select("partition", "offset", F.struct(F.col("value.invoice_id").alias("invoice_id")).alias("key_struct"))


def extract_key_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both change topics rekeyed by one field of a structured key, written as text:
    the invoice id for invoices, the parent invoice id for items."""
    inv = _events(spark, tables_dir, "invoice_events") \
        .select("topic", "partition", "offset", F.struct(F.col("value.id").alias("id")).alias("k"))
    items = _events(spark, tables_dir, "item_events") \
        .select("topic", "partition", "offset", F.struct(F.col("value.invoice_id").alias("id")).alias("k"))
    return inv.unionByName(items).select("topic", "partition", "offset",
                                         F.col("k.id").cast("string").alias("new_key"))


def with_record_name(df: DataFrame, record_name: str, namespace: str) -> DataFrame:
    """Attach the qualified record name to the value column's schema metadata."""
    return df.withMetadata("value", {"record_name": record_name, "record_namespace": namespace})


def set_record_name(spark: SparkSession, tables_dir: str, namespace: str = "tallyline") -> DataFrame:
    """Both change topics with their value schema named; rows are unchanged."""
    inv = with_record_name(_events(spark, tables_dir, "invoice_events"), INVOICE_RECORD, namespace)
    items = with_record_name(_events(spark, tables_dir, "item_events"), ITEM_RECORD, namespace)
    name_of = lambda df: df.schema["value"].metadata["record_name"]
    return inv.select("topic", "partition", "offset", F.lit(name_of(inv)).alias("record_name")) \
        .unionByName(items.select("topic", "partition", "offset", F.lit(name_of(items)).alias("record_name")))


def map_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice record as a document header with an empty item list."""
    ev = _events(spark, tables_dir, "invoice_events")
    return ev.select("partition", "offset", "key", F.col("value.id").alias("id"), F.col("value.code").alias("code"),
                     empty_items().alias("items"), F.col("value.created_at").alias("created_at"),
                     F.col("value.last_updated_at").alias("last_updated_at"))


def timestamp_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record and change times of invoice records as epoch milliseconds."""
    ev = _events(spark, tables_dir, "invoice_events")
    return ev.select("partition", "offset", epoch_millis("ts").alias("ts_ms"),
                     epoch_millis("value.created_at").alias("created_ms"),
                     epoch_millis("value.last_updated_at").alias("updated_ms"))


# ------------------------------------------------------------------------- sketches and audits

def approx_distinct_invoices_per_hour(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct invoice keys with item records per UTC hour."""
    ev = _events(spark, tables_dir, "item_events").where(F.col("key").isNotNull())
    return ev.groupBy(F.date_trunc("hour", "ts").alias("hour")) \
        .agg(F.approx_count_distinct("key", rsd).cast("double").alias("est_keys"))


def _key_counts(ev: DataFrame) -> DataFrame:
    return unique_records(ev).where(F.col("key").isNotNull()).groupBy("topic", "key") \
        .agg(F.count(F.lit(1)).alias("records"))


def approx_heavy_keys(spark: SparkSession, tables_dir: str, share: float = 0.01, tracked: int = 50_000) -> DataFrame:
    """Keys of the item log holding at least ``share`` of its records, with estimated counts.

    A mergeable frequent-items sketch counts all keys in one pass.  It tracks up to ``tracked``
    keys, so its memory does not grow with the number of keys, and a count is off by at most about
    5 / ``tracked`` of all records.  Keys within that error of the share are reported too.
    """
    records = unique_records(_events(spark, tables_dir, "item_events")).where("key IS NOT NULL")
    most = int(1 / share) + 1  # no more keys can hold the share
    found = records.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(key, {most}, {tracked})").alias("keys"))
    return found.select("n", F.inline("keys").alias("key", "est_records")) \
        .where(F.col("est_records") >= F.col("n") * F.lit(share - 5 / tracked)).select("key", "est_records")


def hot_key_report(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` keys with most records per change topic, with their share of the topic.

    Each topic's top keys come from ``orderBy().limit()``, which Spark runs as a per-task
    top-k followed by a merge of those small lists, never a global sort.
    """
    out = None
    for name in ("invoice_events", "item_events"):
        counts = _key_counts(_events(spark, tables_dir, name))
        totals = counts.groupBy("topic").agg(F.sum("records").alias("_n"))
        best = counts.orderBy(F.col("records").desc(), F.col("key").asc()).limit(top)
        ranked = best.join(totals, "topic").select(
            "topic", F.row_number().over(Window.partitionBy("topic").orderBy(F.col("records").desc(), "key"))
            .cast("int").alias("rank"), "key", "records", (F.col("records") / F.col("_n")).alias("share"))
        out = ranked if out is None else out.unionByName(ranked)
    return out


def partition_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, offset range, repeated offsets and time range of every topic partition."""
    cols = ["topic", "partition", "offset", "ts"]
    recs = _events(spark, tables_dir, "invoice_events").select(*cols) \
        .unionByName(_events(spark, tables_dir, "item_events").select(*cols)) \
        .unionByName(_events(spark, tables_dir, "invoice_documents").select(*cols))
    per_offset = recs.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("t0"), F.max("ts").alias("t1"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("n").alias("rows"), F.count("offset").alias("records"),
        (F.sum("n") - F.count("offset")).alias("repeated_rows"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("t0").alias("min_ts"), F.max("t1").alias("max_ts"))


def key_partition_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys found in more than one log partition across both change topics."""
    recs = _events(spark, tables_dir, "invoice_events").select("topic", "partition", "key") \
        .unionByName(_events(spark, tables_dir, "item_events").select("topic", "partition", "key")) \
        .where(F.col("key").isNotNull())
    agg = recs.groupBy("key").agg(F.array_sort(F.collect_set("partition")).alias("partitions"),
                                  F.count_distinct("topic").cast("int").alias("topics"))
    return agg.where(F.size("partitions") > 1)


def event_schema_validation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check both change topics against their record schemas and key rules.

    Each topic is written once, split by status: failing records under
    ``<output>/<topic>/status=quarantine``, valid ones under ``status=valid`` for the next
    step.  The result lists each broken rule per record.
    """
    base = output_dir or new_run_dir(spark, "record-checks")
    out = None
    for name, fields, key_field in (("invoice_events", INVOICE_FIELDS, "id"),
                                    ("item_events", ITEM_FIELDS, "invoice_id")):
        ev = unique_records(_events(spark, tables_dir, name))
        broken = F.filter(F.array(
            F.when(F.col("key").isNull(), F.lit("null_key")),
            F.when(~value_complete(fields), F.lit("null_field")),
            F.when(F.col("key").isNotNull() & ~F.col("key").eqNullSafe(F.col(f"value.{key_field}")),
                   F.lit("key_mismatch"))), lambda r: r.isNotNull())
        checked = ev.withColumn("rules", broken)
        checked.withColumn("status", F.when(F.size("rules") > 0, "quarantine").otherwise("valid")) \
            .write.mode("overwrite").partitionBy("status").parquet(f"{base}/{name}")
        rows = spark.read.parquet(f"{base}/{name}").where(F.col("status") == "quarantine") \
            .select("topic", "partition", "offset", F.explode("rules").alias("rule"))
        out = rows if out is None else out.unionByName(rows)
    return out


# ------------------------------------------------------ result statements (DuckDB SQL)

def _unique(table: str) -> str:
    return f'(SELECT DISTINCT ON (topic, "partition", "offset") * FROM {table})'


TUMBLING_WINDOW_COUNTS_SQL = f"""
SELECT key, date_trunc('second', ts) AS window_start,
  date_trunc('second', ts) + INTERVAL 1 SECOND AS window_end, count(*) AS records
FROM {_unique('item_events')} WHERE key IS NOT NULL
GROUP BY key, date_trunc('second', ts)
"""

LATE_ITEM_RECORDS_SQL = f"""
WITH r AS (
  SELECT "partition", "offset", ts,
    max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM {_unique('item_events')}
)
SELECT "partition", "offset", ts,
  coalesce(date_trunc('second', ts) + INTERVAL 1 SECOND <= st, false) AS late
FROM r
"""

STREAM_LAG_SQL = f"""
WITH u AS (
  SELECT topic, "partition", "offset", ts FROM {_unique('invoice_events')}
  UNION ALL SELECT topic, "partition", "offset", ts FROM {_unique('item_events')}
), r AS (
  SELECT topic, "partition",
    epoch_ms(max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_ms(ts) AS lag
  FROM u
)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE lag > 0) AS late_records,
  coalesce(max(lag) FILTER (WHERE lag > 0), 0) AS max_lag_ms,
  count(*) FILTER (WHERE lag > 1000) AS late_past_1s
FROM r GROUP BY topic, "partition"
"""

FIRST_DELIVERIES_SQL = """
SELECT "partition", "offset", key, ts, value.id AS id, value.code AS code,
  value.created_at AS created_at, value.last_updated_at AS last_updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY key, ts, value ORDER BY "partition", "offset") AS rn
  FROM invoice_events
) WHERE rn = 1
"""

LATEST_INVOICE_VERSION_SQL = """
SELECT key, arg_max(value, (value.last_updated_at, ts, "partition", "offset")).id AS id,
  arg_max(value, (value.last_updated_at, ts, "partition", "offset")).code AS code,
  arg_max(value, (value.last_updated_at, ts, "partition", "offset")).created_at AS created_at,
  arg_max(value, (value.last_updated_at, ts, "partition", "offset")).last_updated_at AS last_updated_at,
  arg_max(ts, (value.last_updated_at, ts, "partition", "offset")) AS ts,
  count(DISTINCT value.last_updated_at) AS versions
FROM (SELECT * FROM invoice_events WHERE key IS NOT NULL)
GROUP BY key
"""

LATEST_ITEM_VERSION_SQL = """
SELECT value.id AS id,
  arg_max(value, (value.last_updated_at, ts, "partition", "offset")).invoice_id AS invoice_id,
  arg_max(value, (value.last_updated_at, ts, "partition", "offset")).name AS name,
  arg_max(value, (value.last_updated_at, ts, "partition", "offset")).last_updated_at AS last_updated_at
FROM item_events WHERE value.id IS NOT NULL
GROUP BY value.id
"""

COMPACTED_EVENT_LOG_SQL = """
SELECT key, max(ts) AS ts,
  arg_max(value, (ts, "partition", "offset")).id AS id,
  arg_max(value, (ts, "partition", "offset")).code AS code,
  arg_max(value, (ts, "partition", "offset")).items AS items,
  arg_max(value, (ts, "partition", "offset")).created_at AS created_at,
  arg_max(value, (ts, "partition", "offset")).last_updated_at AS last_updated_at
FROM invoice_documents GROUP BY key
"""

DOCUMENT_ITEMS_SQL = """
SELECT "partition", "offset", key, CAST(pos AS INTEGER) AS pos, item.id AS item_id, item.name AS item_name
FROM (
  SELECT "partition", "offset", key, generate_subscripts(value.items, 1) - 1 AS pos,
    unnest(value.items) AS item
  FROM invoice_documents WHERE len(value.items) > 0
)
"""

CODE_CHANGES_SQL = """
WITH v AS (
  SELECT value.id AS id, value.last_updated_at AS lu,
    arg_min(value.code, ("partition", "offset")) AS code
  FROM invoice_events
  WHERE key IS NOT NULL AND value.id IS NOT NULL AND value.code IS NOT NULL
    AND value.created_at IS NOT NULL AND value.last_updated_at IS NOT NULL
  GROUP BY value.id, value.last_updated_at
), l AS (
  SELECT id, lu, code, lag(code) OVER (PARTITION BY id ORDER BY lu) AS old_code,
    row_number() OVER (PARTITION BY id ORDER BY lu) AS n
  FROM v
)
SELECT id, lu AS changed_at, old_code, code AS new_code FROM l
WHERE n > 1 AND old_code IS DISTINCT FROM code
"""

UPDATE_SESSIONS_SQL = f"""
WITH r AS (
  SELECT key, ts, lag(ts) OVER (PARTITION BY key ORDER BY ts) AS prev
  FROM {_unique('invoice_events')} WHERE key IS NOT NULL
), s AS (
  SELECT key, ts, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY key ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM r
)
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS records
FROM s GROUP BY key, sid
"""

VALUE_TO_KEY_SQL = """
SELECT "partition", "offset", {'invoice_id': value.invoice_id} AS key_struct FROM item_events
"""

EXTRACT_KEY_FIELD_SQL = """
SELECT topic, "partition", "offset", value.id AS new_key FROM invoice_events
UNION ALL
SELECT topic, "partition", "offset", value.invoice_id FROM item_events
"""

RECORD_NAMES_SQL = """
SELECT topic, "partition", "offset", 'Invoice' AS record_name FROM invoice_events
UNION ALL
SELECT topic, "partition", "offset", 'InvoiceItem' FROM item_events
"""

DOCUMENT_HEADERS_SQL = """
SELECT "partition", "offset", key, value.id AS id, value.code AS code,
  []::STRUCT(id VARCHAR, name VARCHAR)[] AS items, value.created_at AS created_at,
  value.last_updated_at AS last_updated_at
FROM invoice_events
"""

EPOCH_MILLIS_SQL = """
SELECT "partition", "offset", epoch_ms(ts) AS ts_ms, epoch_ms(value.created_at) AS created_ms,
  epoch_ms(value.last_updated_at) AS updated_ms
FROM invoice_events
"""

HEAVY_KEYS_SQL = f"""
WITH c AS (
  SELECT key, count(*) AS n FROM {_unique('item_events')} WHERE key IS NOT NULL GROUP BY key
)
SELECT key, n AS est_records FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

HOT_KEYS_SQL = f"""
WITH c AS (
  SELECT topic, key, count(*) AS records FROM {_unique('invoice_events')} WHERE key IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT topic, key, count(*) AS records FROM {_unique('item_events')} WHERE key IS NOT NULL GROUP BY ALL
), r AS (
  SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS INTEGER) AS rank,
    key, records, records / sum(records) OVER (PARTITION BY topic) AS share
  FROM c
)
SELECT * FROM r WHERE rank <= 10
"""

PARTITION_AUDIT_SQL = """
WITH u AS (
  SELECT topic, "partition", "offset", ts FROM invoice_events
  UNION ALL SELECT topic, "partition", "offset", ts FROM item_events
  UNION ALL SELECT topic, "partition", "offset", ts FROM invoice_documents
)
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS records,
  count(*) - count(DISTINCT "offset") AS repeated_rows, min("offset") AS min_offset,
  max("offset") AS max_offset, min(ts) AS min_ts, max(ts) AS max_ts
FROM u GROUP BY topic, "partition"
"""

KEY_PARTITION_CONFLICTS_SQL = """
WITH u AS (
  SELECT topic, "partition", key FROM invoice_events WHERE key IS NOT NULL
  UNION ALL SELECT topic, "partition", key FROM item_events WHERE key IS NOT NULL
)
SELECT key, list_sort(list(DISTINCT "partition")) AS partitions,
  CAST(count(DISTINCT topic) AS INTEGER) AS topics
FROM u GROUP BY key HAVING count(DISTINCT "partition") > 1
"""

RECORD_RULE_VIOLATIONS_SQL = f"""
SELECT topic, "partition", "offset", 'null_key' AS rule FROM {_unique('invoice_events')} WHERE key IS NULL
UNION ALL
SELECT topic, "partition", "offset", 'null_field' FROM {_unique('invoice_events')}
WHERE value IS NULL OR value.id IS NULL OR value.code IS NULL OR value.created_at IS NULL
   OR value.last_updated_at IS NULL
UNION ALL
SELECT topic, "partition", "offset", 'key_mismatch' FROM {_unique('invoice_events')}
WHERE key IS NOT NULL AND key IS DISTINCT FROM value.id
UNION ALL
SELECT topic, "partition", "offset", 'null_key' FROM {_unique('item_events')} WHERE key IS NULL
UNION ALL
SELECT topic, "partition", "offset", 'null_field' FROM {_unique('item_events')}
WHERE value IS NULL OR value.id IS NULL OR value.invoice_id IS NULL OR value.name IS NULL
   OR value.last_updated_at IS NULL
UNION ALL
SELECT topic, "partition", "offset", 'key_mismatch' FROM {_unique('item_events')}
WHERE key IS NOT NULL AND key IS DISTINCT FROM value.invoice_id
"""

TYPED_ITEM_RECORDS_SQL = f"""
SELECT "partition", "offset", key, ts, value.id AS id, value.invoice_id AS invoice_id, value.name AS name,
  value.last_updated_at AS last_updated_at,
  key IS NOT NULL AND value IS NOT NULL AND value.id IS NOT NULL AND value.invoice_id IS NOT NULL
    AND value.name IS NOT NULL AND value.last_updated_at IS NOT NULL AS valid
FROM {_unique('item_events')}
"""

VALID_INVOICE_RECORDS_SQL = f"""
SELECT key, ts, value.id AS id, value.code AS code, value.created_at AS created_at,
  value.last_updated_at AS last_updated_at
FROM {_unique('invoice_events')}
WHERE key IS NOT NULL AND value IS NOT NULL AND value.id IS NOT NULL AND value.code IS NOT NULL
  AND value.created_at IS NOT NULL AND value.last_updated_at IS NOT NULL
"""

COUNTS_PER_MINUTE_SQL = f"""
WITH u AS (
  SELECT topic, "partition", "offset", key, ts FROM {_unique('invoice_events')}
  UNION ALL SELECT topic, "partition", "offset", key, ts FROM {_unique('item_events')}
)
SELECT topic, date_trunc('minute', ts) AS window_start, count(*) AS records, count(DISTINCT key) AS distinct_keys
FROM u GROUP BY ALL
"""
