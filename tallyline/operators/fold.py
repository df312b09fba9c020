"""The order-dependent document fold, in closed form.

Documents are merged with this rule: an empty accumulator is replaced by the newcomer, an
empty newcomer is ignored, otherwise the newcomer's *first* item is appended.  Given a total
order of the records this has a closed form, so it runs as ordinary partial/final
aggregates (no UDAF and no per-group Python):

* items: all items of the first non-empty record, then the first item of every later
  non-empty record;
* header: that of the first non-empty record, or of the last record when all are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import array_default_empty, array_first_item, array_null_or_empty, empty_items, item_struct

HEADER_FIELDS = ["id", "code", "created_at", "last_updated_at"]
VERSION_BLOCK_ROWS = 1000

# Order of join rows within a window: join time, then the child's time, partition and
# offset, then the parent's time, partition and offset.
JOIN_ROW_ORDER = ["join_ts", "c_ts", "c_partition", "c_offset", "p_ts", "p_partition", "p_offset"]


def join_row_order() -> Column:
    return F.struct(*[F.col(c).alias(c) for c in JOIN_ROW_ORDER])


def _header(value_col: str) -> Column:
    return F.struct(*[F.col(f"{value_col}.{f}").alias(f) for f in HEADER_FIELDS])


def fold_join_rows(join_rows: DataFrame, group_cols: list[str],
                   item_id_from: str = "parent") -> DataFrame:
    """Merge the join rows of each group into one document.

    Each join row carries at most one item, so the fold reduces to the matched items in join
    row order; the header is the first matched row's parent, else the last row's.  ``ts`` is
    the greatest join time of the group.
    """
    matched = F.col("c_ts").isNotNull()
    order = join_row_order()
    item_id = F.col("p_value.id") if item_id_from == "parent" else F.col("c_value.id")
    tagged = F.when(matched, F.struct(order.alias("o"), item_struct(item_id, F.col("c_value.name")).alias("item")))
    header = _header("p_value")
    agg = join_rows.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(tagged)).alias("_items"),
        F.coalesce(F.min_by(header, F.when(matched, order)), F.max_by(header, order)).alias("_h"),
        F.max("join_ts").alias("ts"),
    )
    return agg.select(
        *group_cols, "ts",
        F.col("_h.id").alias("id"), F.col("_h.code").alias("code"),
        F.transform("_items", lambda x: x["item"]).alias("items"),
        F.col("_h.created_at").alias("created_at"),
        F.col("_h.last_updated_at").alias("last_updated_at"))


def changelog_versions(join_rows: DataFrame, group_cols: list[str],
                       item_id_from: str = "parent", block_rows: int = VERSION_BLOCK_ROWS) -> DataFrame:
    """Every intermediate document of each group, one per join row, as an unsuppressed
    changelog emits them: ``version`` is the row's 1-based place in join row order.

    Each version repeats all items so far, so a group's output grows with the square of its
    rows.  Versions are therefore built in blocks of ``block_rows`` that different tasks can
    take; a block gets the items up to its end once and cuts each version's list from them.
    """
    matched = F.col("c_ts").isNotNull()
    item_id = F.col("p_value.id") if item_id_from == "parent" else F.col("c_value.id")
    w = Window.partitionBy(*group_cols).orderBy(*JOIN_ROW_ORDER)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    header = _header("p_value")
    rows = join_rows.select(
        *group_cols,
        F.row_number().over(w).cast("int").alias("version"),
        F.coalesce(F.first(F.when(matched, header), ignorenulls=True).over(running), header).alias("_h"),
        F.count("c_ts").over(running).cast("int").alias("_n"),
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_rows"),
        F.when(matched, item_struct(item_id, F.col("c_value.name"))).alias("_item"))

    def block(version):
        return F.floor((version - 1) / block_rows)

    items = rows.where(F.col("_item").isNotNull()) \
        .select(*group_cols, "version", "_item", F.explode(F.sequence(block(F.col("version")), block(F.col("_rows")))).alias("_block")) \
        .groupBy(*group_cols, "_block").agg(F.array_sort(F.collect_list(F.struct("version", "_item"))).alias("_items")) \
        .select(*group_cols, "_block", F.col("_items._item").alias("_items"))
    # A broadcast join would leave all versions of a group in one task.
    out = rows.select(*group_cols, "version", "_h", "_n", block(F.col("version")).alias("_block")).hint("merge") \
        .join(items, [*group_cols, "_block"], "left")
    return out.select(*group_cols, "version", F.col("_h.id").alias("id"), F.col("_h.code").alias("code"),
                      F.when(F.col("_n") > 0, F.slice("_items", F.lit(1), F.col("_n"))).otherwise(empty_items()).alias("items"),
                      F.col("_h.created_at").alias("created_at"),
                      F.col("_h.last_updated_at").alias("last_updated_at"))


def merge_documents(records: DataFrame, group_cols: list[str], order_cols: list[str],
                    value_col: str = "value") -> DataFrame:
    """Fold document records (each with a header and an item list) per group, in the order
    of ``order_cols``, with the merge rule of this module.  Null lists count as empty.

    Only the first non-empty record contributes its whole list; every other record
    contributes one item, so a group's state grows by one small struct per record.
    """
    items = F.col(f"{value_col}.items")
    non_empty = ~array_null_or_empty(items)
    order = F.struct(*[F.col(c).alias(c) for c in order_cols])
    header = _header(value_col)
    agg = records.groupBy(*group_cols).agg(
        F.min_by(items, F.when(non_empty, order)).alias("_first_items"),
        F.array_sort(F.collect_list(F.when(non_empty, F.struct(order.alias("o"), array_first_item(items).alias("item"))))).alias("_firsts"),
        F.coalesce(F.min_by(header, F.when(non_empty, order)), F.max_by(header, order)).alias("_h"),
    )
    tail = F.transform(F.slice("_firsts", 2, F.greatest(F.size("_firsts") - 1, F.lit(0))), lambda x: x["item"])
    merged = F.when(F.size("_firsts") == 0, F.array().cast(records.schema[value_col].dataType["items"].dataType)) \
        .otherwise(F.concat(array_default_empty("_first_items"), tail))
    return agg.select(*group_cols, F.col("_h.id").alias("id"), F.col("_h.code").alias("code"),
                      merged.alias("items"), F.col("_h.created_at").alias("created_at"),
                      F.col("_h.last_updated_at").alias("last_updated_at"))
