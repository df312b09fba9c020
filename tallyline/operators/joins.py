"""Joins: the item-to-invoice equi-join and the time-bounded left join of two keyed streams.

The interval join partitions both sides on ``(key, time bucket)`` instead of ``key`` alone.
A key that owns a large share of the records (a consolidated invoice updated all day) is then
spread over many buckets, and each sort-merge group only compares records a few seconds apart.
Each record is copied into every bucket its partners can fall in (two at most when the
bucket is at least twice the bound), and every join row is kept in exactly one bucket: the
one holding the window it will be aggregated in.  Downstream window aggregations group on
``(key, bucket, window_start)`` and reuse this partitioning without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import array_append_item, empty_items, item_struct, second_window_start
from tallyline.schemas import INVOICE_FIELDS, ITEM_FIELDS
from tallyline.sources.topics import valid_records

JOIN_BOUND_MS = 1000
BUCKET_MS = 10_000


def parent_inner_join(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Items joined many-to-one to their invoice; items without an invoice drop out.

    The invoice side is the smaller, unique-keyed table; Spark broadcasts it only when its
    measured size is under the broadcast threshold and sort-merges otherwise.
    """
    inv = invoices.select(F.col("id").alias("_inv_id"), "code", "created_at", "last_updated_at")
    return (items.join(inv, items["invoice_id"] == inv["_inv_id"], "inner")
            .select(F.col("id").alias("item_id"), "invoice_id", "name", "code",
                    "created_at", "last_updated_at"))


def time_buckets(ms, before_ms: int, after_ms: int, bucket_ms: int):
    lo = F.floor((ms - F.lit(before_ms)) / F.lit(bucket_ms)).cast("long")
    hi = F.floor((ms + F.lit(after_ms)) / F.lit(bucket_ms)).cast("long")
    return F.explode(F.sequence(lo, hi))


def home_bucket(ms, bucket_ms: int):
    return F.floor(ms / F.lit(bucket_ms)).cast("long")


def interval_left_join(parents: DataFrame, children: DataFrame,
                       bound_ms: int = JOIN_BOUND_MS, bucket_ms: int = BUCKET_MS,
                       window_on: str = "join_ts", window_ms: int = 1000,
                       parent_fields=INVOICE_FIELDS, child_fields=ITEM_FIELDS,
                       partitions: int | None = None) -> DataFrame:
    """Left-join parent records to child records of the same key with ``|c.ts - p.ts| <= bound``.

    Inputs are topic records (``topic, partition, offset, key, ts, value``), repeats included.
    Copies of one record (whole-row repeats of one ``topic, partition, offset``) count once:
    they are removed after the shuffle, inside the join's partitioning, by a hash aggregate; records without key, time or a complete value are
    skipped.  Output: one row per matched pair and one per parent without a match, with
    ``key, bucket, p_partition, p_offset, p_ts, p_value, c_partition, c_offset, c_ts, c_value,
    join_ts`` (the later time) and ``window_start`` (the window of ``join_ts``, or of the
    parent's time when ``window_on="parent"``).  Rows are hash-partitioned on
    ``(key, bucket)``, and every row of one ``(key, window_start)`` sits in one bucket.
    """
    if bucket_ms % window_ms:
        raise ValueError("bucket_ms must be a multiple of window_ms")
    if window_on not in ("join_ts", "parent"):
        raise ValueError("window_on is 'join_ts' or 'parent'")
    n = [partitions] if partitions else []  # without a number, adaptive execution may coalesce

    ts_ms = F.unix_millis("ts")
    p = (valid_records(parents, parent_fields)
         .select("key", F.col("topic").alias("p_topic"), F.col("partition").alias("p_partition"),
                 F.col("offset").alias("p_offset"), F.col("ts").alias("p_ts"),
                 F.col("value").alias("p_value"), time_buckets(ts_ms, 0, bound_ms, bucket_ms).alias("bucket"))
         .repartition(*n, "key", "bucket")
         .distinct())
    c = (valid_records(children, child_fields)
         .select(F.col("key").alias("c_key"), F.col("topic").alias("c_topic"),
                 F.col("partition").alias("c_partition"), F.col("offset").alias("c_offset"),
                 F.col("ts").alias("c_ts"), F.col("value").alias("c_value"),
                 time_buckets(ts_ms, bound_ms, bound_ms, bucket_ms).alias("c_bucket"))
         .repartition(*n, "c_key", "c_bucket")
         .distinct())

    bound = F.expr(f"INTERVAL {bound_ms} MILLISECONDS")
    cond = ((p["key"] == c["c_key"]) & (p["bucket"] == c["c_bucket"])
            & (c["c_ts"] >= p["p_ts"] - bound) & (c["c_ts"] <= p["p_ts"] + bound))
    joined = p.join(c, cond, "left")

    join_ts = F.greatest("p_ts", "c_ts")
    home = home_bucket(F.unix_millis("p_ts"), bucket_ms)
    if window_on == "parent":
        keep = F.col("bucket") == home
        win = second_window_start("p_ts", window_ms)
    else:
        keep = F.col("bucket") == home_bucket(F.unix_millis(join_ts), bucket_ms)
        win = second_window_start(join_ts, window_ms)
    return (joined.where(keep)
            .select("key", "bucket", "p_partition", "p_offset", "p_ts", "p_value",
                    "c_partition", "c_offset", "c_ts", "c_value",
                    join_ts.alias("join_ts"), win.alias("window_start")))


def attach_child(join_rows: DataFrame, item_id_from: str = "parent") -> DataFrame:
    """The document of each join row: the parent's header with ``[]`` when nothing matched,
    else with the one matched item appended.

    The item's ``id`` is the parent's id by default, as the published documents carry it;
    ``item_id_from="child"`` uses the item's own id.
    """
    item_id = F.col("p_value.id") if item_id_from == "parent" else F.col("c_value.id")
    items = F.when(F.col("c_ts").isNull(), empty_items()).otherwise(
        array_append_item(empty_items(), item_struct(item_id, F.col("c_value.name"))))
    return join_rows.select(
        "p_partition", "p_offset", "c_partition", "c_offset", "key",
        F.col("p_value.id").alias("id"), F.col("p_value.code").alias("code"),
        items.alias("items"),
        F.col("p_value.created_at").alias("created_at"),
        F.col("p_value.last_updated_at").alias("last_updated_at"))
