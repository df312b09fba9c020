"""From raw documents to packed training sequences.

Each stage gets what the one before it kept and applies one operator of ``tallyline.llm``.
``run`` writes every stage's result to the cluster's shared folder and reads it back, so a
stage is never computed twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import decontamination, packing, quality
from tallyline.llm.exact_dedup import DigestIndex
from tallyline.llm.shingle_join import similar_documents
from tallyline.llm.staging import staged
from tallyline.session import new_run_dir
from tallyline.sources.tables import read_table


ROW = "row_key"  # tells rows apart where ids are null or repeated


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on the ``labels`` table finds good."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id, and give every row a key of its own.

    The key is fixed once the result is written.
    """
    return DigestIndex(spark, new_run_dir(spark, "llm/digest_index")).keep_new(docs) \
        .withColumn(ROW, F.monotonically_increasing_id())


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the smallest id, of each group linked by 80 in 100 shared five-word shingles.

    A row without an id stays only if no row of its group has one.
    """
    groups = similar_documents(docs, 5, 80, key=ROW).select(ROW, "component").join(docs.select(ROW, "doc_id"), ROW)
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"))
    return docs.join(first.select(f"first.{ROW}"), ROW, "left_semi")


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row, or all, of a benchmark item."""
    hit = decontamination.find_benchmark(docs, read_table(spark, sf_dir, "benchmark"), key=ROW).where("n_hit > 0").select(ROW)
    return docs.join(hit, ROW, "left_anti")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of up to 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, tokenizer, keep_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("exact_dedup", distinct_texts),
    ("near_dedup", no_near_copies),
    ("decontamination", no_benchmark_text),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces with their token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
