"""Connected components of an edge list, by alternating large-star and small-star steps.

A large star links every larger neighbour of a vertex to the least vertex it knows; a small
star does the same for smaller neighbours.  Alternating them turns each component into a
star around its least vertex within few rounds, however long its chains are.  Rounds go on
until the edges no longer change.  Each round's edges are written to the shared folder and
read back, so neither lineage nor size estimates pile up and a lost executor repeats one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import new_run_dir


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _to_least(edges: DataFrame) -> DataFrame:
    """``a, b, least``: each edge with the least vertex among ``a`` and its neighbours ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("least"))
    return edges.join(least, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _to_least(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Expects ``a > b`` on every edge, which a large star leaves."""
    stars = _to_least(edges)
    return stars.select("a", F.col("least").alias("b")).unionByName(
        stars.where(F.col("b") > F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component`` for every vertex of ``edges``; the component is its least vertex.

    Edges with a null end and edges from a vertex to itself are ignored; repeated edges and
    either direction count as one.
    """
    base = new_run_dir(edges.sparkSession, "components")
    current = _stored(edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct(), f"{base}/0")
    mark, turn = None, 0
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            break
        mark, turn = found, turn + 1
        current = _stored(_small_star(_large_star(current)), f"{base}/{turn}")
    return current.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct())
