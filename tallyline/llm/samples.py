"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.staging import staged


def fold_of(key: Column, folds: int) -> Column:
    """Fold of a row, 0 to ``folds - 1``: the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def least_hashes(rows: DataFrame, group: str, name: str, order: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each group in the order of ``name``, a 64-bit hash, then ``order``.

    ``place`` numbers them from 1.  ``rows`` are read twice.  As hashes spread evenly, a group's size tells up to which
    hash its first rows lie; only about twice as many as wanted are then sorted, however many
    rows and tasks there are.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    share = F.col(name).cast("double") / 2.0 ** 64 + 0.5
    near = rows.join(F.broadcast(sizes), group).where(share * F.col("size") <= 2 * count + 100).drop("size")
    return near.withColumn("place", F.row_number().over(Window.partitionBy(group).orderBy(name, *order))).where(F.col("place") <= count)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int,
                    key: str = "doc_id", text: str = "text", least: int = 200) -> pa.Table:
    """``text, label`` of labelled documents of up to ``max_chars`` characters.

    They are the first ``rows`` in the order of their key's hash, which spreads them over the
    table and makes the sample the same on every run, and as many more as it takes to have
    ``least`` documents of each label value, or all if there are fewer.  Labels that are null,
    and documents that are null or longer than the bound, are left out before anything is
    counted.  Only the bounded list of keys is broadcast.
    """
    docs = documents.select(key, F.col(text).alias("text")).where(F.length("text") <= max_chars)
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("label")).dropDuplicates([key])
    known = staged(known.join(docs.select(key), key, "left_semi").withColumn("name", F.xxhash64(key)), "sample")
    chosen = least_hashes(known, "label", "name", [key], max(rows, least)) \
        .withColumn("overall", F.row_number().over(Window.orderBy("name", key))) \
        .where((F.col("overall") <= rows) | (F.col("place") <= least)).select(key, "label")
    table = docs.join(F.broadcast(chosen), key).select(key, "text", "label").toArrow()
    return table.sort_by([(key, "ascending"), ("text", "ascending")]).select(["text", "label"])
