"""Tokenised corpora in compact binary files.

A corpus becomes one long run of token ids: all documents in ascending order of their key,
each closed by an end mark.  The run is cut between documents into blocks, which are coded
independently with one shared table of token frequencies (see ``entropy``).

Files are Parquet, so any storage that Spark can reach will do: ``counts`` holds the frequency
of each id and ``blocks`` one row for each block with its documents' keys and sizes, its coded
words, checkpoints and checksums.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.entropy import Block, FrequencyTable, decode, encode
from tallyline.llm.staging import staged
from tallyline.llm.text_parts import BytePairs, PartMemory
from tallyline.session import new_run_dir
from tallyline.sources.tables import read_table

BLOCK_TOKENS = 1_000_000  # a block ends with the document that reaches this size
REMEMBERED_PARTS = 300_000  # about 60 MB in each worker process

BLOCK_COLUMNS = "before long, tokens long, lanes int, words binary, states binary, positions array<long>, checksums array<long>"


def _binary(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def _flat_ids(column: pa.Array, id_type: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column and where each row's begin."""
    _, where, data = column.buffers()
    bounds = np.frombuffer(where, np.int32)[column.offset:column.offset + len(column) + 1] // np.dtype(id_type).itemsize
    return np.frombuffer(data, id_type, bounds[-1]), bounds


@cache
def _tokenizer(path: str) -> tuple[BytePairs, PartMemory]:
    """One tokenizer and its memory for each worker process."""
    model = BytePairs(path, special=True)
    return model, PartMemory(lambda parts: [np.array(ids, model.id_type).tobytes() for ids in model.ids(parts)], REMEMBERED_PARTS, model.unbroken)


def token_ids(documents: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids`` for every row: its text's ids and ``end_id``, as little-endian integers of the
    smallest size that holds the vocabulary.  A null text has no ids of its own."""
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, memory = _tokenizer(tokenizer)
        for batch in batches:
            for row, entries, at, bounds in memory.read(batch.column(1)):
                rows = len(bounds) - 1
                at = np.insert(at, bounds[1:], len(entries))
                entries.append(np.array([end_id], model.id_type).tobytes())
                size = np.fromiter(map(len, entries), np.int64, len(entries))[at]
                total = np.concatenate(([0], np.cumsum(size)))
                ids = b"".join(map(entries.__getitem__, at.tolist()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, rows),
                                                  _binary(ids, total[bounds + np.arange(rows + 1)])], [key, "ids"])

    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids binary")


def count_ids(tokens: DataFrame, id_type: str) -> DataFrame:
    """``id, count`` over all rows, summed in each task before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                found = np.bincount(_flat_ids(batch.column(0), id_type)[0], minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["id", "count"])

    return tokens.select("ids").mapInArrow(run, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def _frequencies(spark: SparkSession, path: str) -> np.ndarray:
    """Count of each id; as long as the vocabulary at most, so it fits the driver."""
    table = spark.read.schema("id long, count long").parquet(f"{path}/counts").toArrow()
    ids = table["id"].to_numpy()
    counts = np.zeros(int(ids.max()) + 1 if len(ids) else 0, np.int64)
    counts[ids] = table["count"].to_numpy()
    return counts


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Tokenise all documents and write them to the new folder ``path`` in order of their key.

    Null keys come first and rows that share a key by a hash of their ids.  Other columns are
    not read.  An empty table gives files without blocks.
    """
    spark = documents.sparkSession
    tokens = staged(token_ids(documents, tokenizer, end_id, key, text), "token_ids", "zstd")
    id_type = _tokenizer(tokenizer)[0].id_type.str
    count_ids(tokens, id_type).coalesce(1).write.parquet(f"{path}/counts")
    counts = _frequencies(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(counts)
        keys, sizes, ids, written, held = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            documents, coded = pa.concat_arrays(keys), encode(np.concatenate(ids), table)
            lists = [pa.array(np.concatenate(sizes)), pa.array(coded.positions), pa.array(coded.checksums)]
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in (documents, lists[0])]
                + [pa.array([written]), pa.array([coded.tokens]), pa.array([coded.lanes], pa.int32()), pa.array([coded.words.tobytes()]),
                   pa.array([coded.states.tobytes()])]
                + [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists[1:]],
                ["keys", "sizes", "before", "tokens", "lanes", "words", "states", "positions", "checksums"])

        for batch in batches:
            if not batch.num_rows:
                continue
            flat, bounds = _flat_ids(batch.column(1), id_type)
            row = 0
            while row < batch.num_rows:
                last = int(np.searchsorted(bounds, bounds[row] + BLOCK_TOKENS - held))
                last = min(max(last, row + 1), batch.num_rows)
                keys.append(batch.column(0).slice(row, last - row))
                sizes.append(np.diff(bounds[row:last + 1]).astype(np.int64))
                ids.append(flat[bounds[row]:bounds[last]].copy())
                held += len(ids[-1])
                row = last
                if held >= BLOCK_TOKENS:
                    yield block()
                    keys, sizes, ids, written, held = [], [], [], written + held, 0
        if held:
            yield block()

    kind = documents.schema[key].dataType.simpleString()
    tokens.orderBy(key, F.xxhash64("ids")).mapInArrow(run, f"keys array<{kind}>, sizes array<long>, {BLOCK_COLUMNS}") \
        .withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Decode files of ``write_tokens``: ``key, start, ids`` of each document.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit
    integers, the end mark included.  Damaged blocks raise an error.
    """
    counts, blocks = _frequencies(spark, path), spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(counts)
        for batch in batches:
            for i in range(batch.num_rows):
                keys, sizes, before, tokens, lanes, words, states, positions, checksums, part = (c[i] for c in batch.columns)
                coded = Block(tokens.as_py(), lanes.as_py(), np.frombuffer(words.as_buffer(), np.uint32),
                              np.frombuffer(states.as_buffer(), np.uint64).reshape(-1, lanes.as_py()),
                              positions.values.to_numpy(), checksums.values.to_numpy())
                bounds = np.concatenate(([0], np.cumsum(sizes.values.to_numpy())))
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(np.full(len(bounds) - 1, part.as_py())), pa.array(before.as_py() + bounds[:-1]),
                     _binary(decode(coded, table).astype("<u4"), bounds * 4)], [key, "part", "at", "ids"])

    part = F.shiftright("block", 33).alias("part")  # the sorted partition that a block was written from
    documents = blocks.select("keys", "sizes", "before", "tokens", "lanes", "words", "states", "positions", "checksums", part) \
        .mapInArrow(run, f"`{key}` {kind}, part long, at long, ids binary")
    parts = blocks.select("tokens", part).groupBy("part").agg(F.sum("tokens").alias("size")).select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("first"))
    return documents.join(F.broadcast(parts), "part").select(key, (F.col("first") + F.col("at")).alias("start"), "ids")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as files of byte-level BPE ids, read them back and describe each document.

    Returns ``doc_id, start, n_tokens, ids_crc32``.  The tokenizer lies in ``TOKENIZER_DIR``.
    """
    path = new_run_dir(spark, "llm/token_files")
    write_tokens(read_table(spark, tables_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 0)
    return read_tokens(spark, path).select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                                           F.crc32("ids").alias("ids_crc32"))
