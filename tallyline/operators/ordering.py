"""Running maxima over a log in offset order, computed in parallel.

A per-partition running maximum over the whole log would put each log partition in one
task.  Instead records are cut into chunks of consecutive offsets: chunk maxima are
aggregated in parallel, each chunk learns the maximum of all earlier chunks from that small
table, and the running maximum inside a chunk is a window over that chunk alone.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_SIZE = 100_000


def max_of_earlier(df: DataFrame, partition_cols: list[str], order_col: str, value_col: str,
                   out_col: str, chunk_size: int = CHUNK_SIZE, chunk: Column | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` of the rows before each row, in
    ``order_col`` order within ``partition_cols`` (null for the first row).

    ``order_col`` must be unique within a partition.  ``chunk`` overrides the chunking
    expression; it must be non-decreasing in ``order_col``.
    """
    chunk_expr = chunk if chunk is not None else F.floor(F.col(order_col) / F.lit(chunk_size)).cast("long")
    with_chunk = df.withColumn("_chunk", chunk_expr)
    chunk_max = with_chunk.groupBy(*partition_cols, "_chunk").agg(F.max(value_col).alias("_chunk_max"))
    before = Window.partitionBy(*partition_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_max.select(*partition_cols, "_chunk", F.max("_chunk_max").over(before).alias("_prior_max"))
    inside = Window.partitionBy(*partition_cols, "_chunk").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (with_chunk.join(prior, [*partition_cols, "_chunk"], "inner")
            .withColumn(out_col, F.greatest(F.col("_prior_max"), F.max(value_col).over(inside)))
            .drop("_chunk", "_prior_max"))


def neighbour(df: DataFrame, key: str, order_cols: list[str], value_col: str, out_col: str,
              after: bool = False, chunk: str = "day") -> DataFrame:
    """Add ``out_col``: a struct with ``value_col`` of the key's row just before each row, or
    just after it, in the order of ``order_cols``; null where there is none.

    The first of ``order_cols`` is a time.  Rows are windowed per key and ``chunk`` of that
    time, and a small table of chunk edges links the chunks, so a busy key is spread over
    many tasks.  ``key`` and the time must not be null, and the order must be unique in a key.
    """
    step, edge_of = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    rows = df.withColumn("_chunk", F.date_trunc(chunk, order_cols[0])).withColumn("_own", F.struct(value_col))
    edges = rows.groupBy(key, "_chunk").agg(edge_of("_own", F.struct(*order_cols)).alias("_edge"))
    edges = edges.select(key, "_chunk", step("_edge").over(Window.partitionBy(key).orderBy("_chunk")).alias("_edge"))
    inside = Window.partitionBy(key, "_chunk").orderBy(*order_cols)
    return (rows.join(edges, [key, "_chunk"])
            .withColumn(out_col, F.coalesce(step("_own").over(inside), F.col("_edge")))
            .drop("_chunk", "_own", "_edge"))


def join_nulls(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join in which nulls are equal."""
    right = right.withColumnsRenamed({c: f"_{c}" for c in on})
    return left.join(right, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on])).drop(*[f"_{c}" for c in on])


def numbered(rows: DataFrame, group: list[str], order: list[str], folder: str) -> DataFrame:
    """Number the rows of each group from 0 (``position``) and add the group's size ``n``.

    Rows are sorted over all tasks and written to the new folder ``folder``, which the result
    reads.  Only one row for each group and sorted partition is counted on.
    """
    spark = rows.sparkSession
    rows = rows.orderBy(*group, *order).withColumn("at", F.monotonically_increasing_id())
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder).withColumn("part", F.shiftright("at", 33))
    whole = Window.partitionBy(*group)
    runs = rows.groupBy(*group, "part").agg(F.min("at").alias("low"), F.count("*").alias("size")).select(
        *group, "part", "low", (F.sum("size").over(whole.orderBy("part")) - F.col("size")).alias("before"),
        F.sum("size").over(whole).alias("n"))
    return join_nulls(rows, runs, [*group, "part"]).withColumn("position", F.col("before") + F.col("at") - F.col("low")) \
        .drop("at", "part", "low", "before")


def offset_ranges(records: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Which offsets of each topic partition occur, as ranges without gaps: ``topic, partition, lo, hi``.

    ``records`` holds each position once.
    """
    chunk = F.floor(F.col("offset") / chunk_size)
    rank = F.row_number().over(Window.partitionBy("topic", "partition", "chunk").orderBy("offset"))
    runs = records.select("topic", "partition", "offset", chunk.alias("chunk")).withColumn("run", F.col("offset") - rank)
    return merge_ranges(runs.groupBy("topic", "partition", "chunk", "run").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges of one topic partition that overlap or follow each other."""
    by_start = Window.partitionBy("topic", "partition").orderBy("lo", "hi")
    reached = F.max("hi").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("lo") > reached + 1, F.lit(True)).cast("long")
    return ranges.select("topic", "partition", "lo", "hi", begins.alias("begins")) \
        .withColumn("run", F.sum("begins").over(by_start)).groupBy("topic", "partition", "run") \
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("run")


def outside_ranges(records: DataFrame, ranges: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Records whose position lies in none of the ranges.  Each record meets only the ranges near it."""
    records = records.withColumn("_chunk", F.floor(F.col("offset") / chunk_size))
    near = records.select("topic", "partition", "_chunk").distinct().join(ranges, ["topic", "partition"]) \
        .where((F.col("hi") >= F.col("_chunk") * chunk_size) & (F.col("lo") < (F.col("_chunk") + 1) * chunk_size))
    same = [F.col(f"r.{c}") == F.col(f"n.{c}") for c in ("topic", "partition", "_chunk")]
    return records.alias("r").join(near.alias("n"), reduce(and_, same) & F.col("r.offset").between(F.col("n.lo"), F.col("n.hi")), "left_anti") \
        .drop("_chunk")
