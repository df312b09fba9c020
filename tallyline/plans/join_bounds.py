"""Which time bound suits the join of invoice and item records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.schemas import INVOICE_FIELDS, ITEM_FIELDS
from tallyline.sources.topics import read_topic, unique_records, valid_records

BOUNDS_MS = (100, 250, 500, 1000, 2000, 5000, 10_000, 30_000, 60_000)


def count_pairs(parents: DataFrame, children: DataFrame, bounds_ms: tuple[int, ...]) -> DataFrame:
    """Right, wrong and missed pairs of equal key under each bound; both sides have ``key, ms, version``.

    A pair is right if both records carry the same version.  Records of one key, time and version
    are counted first and pairs are products of those counts.  Right pairs of any gap need no
    comparison of times; all others meet in time slots as long as the greatest bound.
    """
    slot_ms = max(bounds_ms)
    slot = F.floor(F.col("ms") / slot_ms)
    p = parents.groupBy("key", "ms", "version").agg(F.count("*").alias("n")).withColumn("slot", slot)
    c = children.groupBy("key", "ms", "version").agg(F.count("*").alias("c_n")) \
        .withColumn("slot", F.explode(F.sequence(slot - 1, slot + 1))).withColumnsRenamed({"ms": "c_ms", "version": "c_version"})
    near = p.join(c, ["key", "slot"]).select(
        F.abs(F.col("ms") - F.col("c_ms")).alias("gap"), (F.col("version") == F.col("c_version")).alias("right"),
        (F.col("n") * F.col("c_n")).alias("pairs")).where(F.col("gap") <= slot_ms)
    all_right = parents.groupBy("key", "version").agg(F.count("*").alias("n")).join(
        children.groupBy("key", "version").agg(F.count("*").alias("c_n")), ["key", "version"]) \
        .select((F.col("n") * F.col("c_n")).alias("pairs"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("pairs"))), F.lit(0))

    def row(bound: int) -> Column:
        right = total((F.col("gap") <= bound) & F.col("right"))
        return F.struct(F.lit(bound).alias("bound_ms"), right.alias("right_pairs"),
                        total((F.col("gap") <= bound) & ~F.col("right")).alias("wrong_pairs"),
                        (total(F.col("gap").isNull()) - right).alias("missed_pairs"))

    return near.unionByName(all_right, allowMissingColumns=True) \
        .agg(F.array(*[row(b) for b in bounds_ms]).alias("rows")).select(F.inline("rows"))


def join_bound_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of invoice and item records that each join bound finds rightly, finds wrongly and misses.

    Both records of a right pair come from one change of the invoice.
    """
    return count_pairs(*[
        unique_records(valid_records(read_topic(spark, tables_dir, table), fields))
        .select("key", F.unix_millis("ts").alias("ms"), F.col("value.last_updated_at").alias("version"))
        for table, fields in (("invoice_events", INVOICE_FIELDS), ("item_events", ITEM_FIELDS))], BOUNDS_MS)


# ------------------------------------------------------ result statements (DuckDB SQL)

JOIN_BOUND_TRADEOFF_SQL = f"""
WITH p AS (
  SELECT DISTINCT "partition", "offset", key, ts, value.last_updated_at AS version FROM invoice_events
  WHERE key IS NOT NULL AND value.id IS NOT NULL AND value.code IS NOT NULL AND value.created_at IS NOT NULL
    AND value.last_updated_at IS NOT NULL
), c AS (
  SELECT DISTINCT "partition", "offset", key, ts, value.last_updated_at AS version FROM item_events
  WHERE key IS NOT NULL AND value.id IS NOT NULL AND value.invoice_id IS NOT NULL AND value.name IS NOT NULL
    AND value.last_updated_at IS NOT NULL
), pairs AS (
  SELECT abs(epoch_ms(c.ts) - epoch_ms(p.ts)) AS gap, p.version = c.version AS same FROM p JOIN c USING (key)
)
SELECT bound_ms, count(*) FILTER (same AND gap <= bound_ms) AS right_pairs,
  count(*) FILTER (NOT same AND gap <= bound_ms) AS wrong_pairs, count(*) FILTER (same AND gap > bound_ms) AS missed_pairs
FROM (SELECT unnest({list(BOUNDS_MS)}) AS bound_ms) LEFT JOIN pairs ON true GROUP BY bound_ms
"""
