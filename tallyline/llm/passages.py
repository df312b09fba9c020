"""Removal of passages that an earlier document already holds.

Every run of ``window`` words of a document is looked up in all documents with a smaller
key.  A run is found by its anchor, the least hash among its short word runs: equal runs
have equal anchors, and neighbouring runs mostly share one, so one shuffled row carries
several runs.  Each task first settles the repeats within its own batch, so that however
many documents share a passage, a batch sends it once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.words import gram_starts, ngrams, pieces, split_words
from tallyline.sources.tables import read_table

ANCHOR_WORDS = 4
ANCHOR_BITS = (1 << 32) - 1  # enough to bring equal runs together; their whole hashes then tell them apart
BATCH_BYTES = 8_000_000


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values."""
    n, span = len(values) - width + 1, 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span:width - span + n])


def _least(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each position, the least document among positions with an equal key."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    out = np.empty(len(keys), docs.dtype)
    out[order] = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(np.append(first, len(keys))))
    return out


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a stretch of consecutive positions (first column) with equal other columns begins."""
    at, *same = columns
    begin = np.concatenate(([True], at[1:] != at[:-1] + 1))
    for column in same:
        begin[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begin)


_ROWS = pa.schema([("place", pa.int64()), ("doc", pa.int64()), ("stop", pa.int32()), ("windows", pa.binary())])
_SPANS = pa.schema([("doc", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])


def _place(start: np.ndarray, anchor: np.ndarray) -> pa.Array:
    """A start and part of its anchor in one number, which takes less room in the shuffle than two columns."""
    return pa.array((start.astype(np.int64) << 32) | (anchor & np.uint64(ANCHOR_BITS)).astype(np.int64))


def _anchored(window: int):
    """Rows of one anchor each with the hashes of its runs, or, without hashes, a span already known to repeat."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in pieces(batch.column(1), BATCH_BYTES):
                words = split_words(data, offsets)
                hashes = words.hashes()
                at = gram_starts(words.bounds, window)
                if not len(at):
                    continue
                grams = ngrams(hashes, ANCHOR_WORDS)
                anchor = _sliding_min(grams, window - ANCHOR_WORDS + 1)[at]
                whole = ngrams(hashes, window)[at]
                owner = np.repeat(np.arange(len(words.counts)), np.diff(np.searchsorted(at, words.bounds)))
                doc, place = keys[row:row + len(words.counts)][owner], (at - words.bounds[owner]).astype(np.int32)
                repeat = doc > _least(whole, doc)
                known, fresh = np.flatnonzero(repeat), np.flatnonzero(~repeat)
                if len(known):
                    first = _runs(at[known], owner[known])
                    last = np.append(first[1:], len(known)) - 1
                    yield pa.RecordBatch.from_arrays(
                        [_place(place[known[first]], grams[at[known[first]]]), pa.array(doc[known[first]]),
                         pa.array(place[known[last]] + np.int32(window)), pa.nulls(len(first), pa.binary())], schema=_ROWS)
                if len(fresh):
                    first = _runs(at[fresh], owner[fresh], anchor[fresh])
                    sizes = np.append(first, len(fresh)).astype(np.int32) * 8
                    packed = pa.Array.from_buffers(pa.binary(), len(first), [
                        None, pa.py_buffer(sizes), pa.py_buffer(whole[fresh])])
                    yield pa.RecordBatch.from_arrays(
                        [_place(place[fresh[first]], anchor[fresh[first]]), pa.array(doc[fresh[first]]),
                         pa.array(np.zeros(len(first), np.int32)), packed], schema=_ROWS)

    return read


def _repeats(window: int):
    """Spans of runs that a smaller document also holds, from rows sorted by anchor."""

    def settle(table: pa.Table) -> pa.RecordBatch:
        packed = table["windows"].combine_chunks()
        if isinstance(packed, pa.ChunkedArray):
            packed = packed.chunk(0)
        ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:packed.offset + len(packed) + 1]
        counts = np.diff(ends) // 8
        whole = np.frombuffer(packed.buffers()[2], np.uint8)[ends[0]:ends[-1]].view(np.uint64)
        doc, start = table["doc"].to_numpy(), table["place"].to_numpy() >> 32
        row = np.repeat(np.arange(len(counts)), counts)
        docs = doc[row]
        repeat = np.flatnonzero(docs > _least(whole, docs))
        place = (start - (np.cumsum(counts) - counts))[row[repeat]] + repeat
        if not len(repeat):
            return pa.RecordBatch.from_pylist([], _SPANS)
        first = _runs(repeat, row[repeat])
        last = np.append(first[1:], len(repeat)) - 1
        return pa.RecordBatch.from_arrays([pa.array(docs[repeat[first]]), pa.array(place[first].astype(np.int32)),
                                           pa.array((place[last] + window).astype(np.int32))], schema=_SPANS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            known = batch.filter(batch["windows"].is_null())
            if len(known):
                start = (known["place"].to_numpy() >> 32).astype(np.int32)
                yield pa.RecordBatch.from_arrays([known["doc"], pa.array(start), known["stop"]], schema=_SPANS)
            batch = batch.filter(batch["windows"].is_valid())
            if not len(batch):
                continue
            anchor = batch["place"].to_numpy() & ANCHOR_BITS
            cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if held and (cut or held[-1]["place"][-1].as_py() & ANCHOR_BITS != anchor[0]):
                held.append(batch.slice(0, cut))
                yield settle(pa.Table.from_batches(held))
                held = []
            elif cut:
                yield settle(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield settle(pa.Table.from_batches(held))

    return read


def repeated_spans(documents: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, spans``: word positions ``start`` to before ``stop`` that repeat a document with a smaller key.

    Documents without such spans, null keys and null texts give no row.
    """
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text) \
        .mapInArrow(_anchored(window), "place long, doc long, stop int, windows binary")
    anchor = F.col("place").bitwiseAND(ANCHOR_BITS)
    return rows.repartition(anchor).sortWithinPartitions(anchor) \
        .mapInArrow(_repeats(window), "doc long, start int, stop int") \
        .groupBy(F.col("doc").alias(key)).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text's words outside its spans, joined by single spaces, with both counts."""
    kept, n_words, n_removed = [], [], []
    for text, cuts in zip(texts, spans):
        words = (text.as_py() or "").encode().split()
        rest, at, end = [], 0, len(words)
        for cut in sorted((c["start"], c["stop"]) for c in cuts.as_py() or ()):
            rest += words[at:max(at, cut[0])]
            at = max(at, min(cut[1], end))
        rest += words[at:]
        kept.append(b" ".join(rest))
        n_words.append(end)
        n_removed.append(end - len(rest))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
                                       pa.array(n_removed, pa.int64())], ["kept", "n_words", "n_removed"])


def remove_repeated_passages(documents: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word covered by a run of ``window`` words that a document with a smaller key also holds.

    Runs are judged on the input.  Returns ``key, kept, n_words, n_removed``, one row for
    each row of ``documents``; ``kept`` is what is left, joined by single spaces.  Null texts
    have no words, rows with a null key stay whole, and rows that repeat a key get the
    removals found in any of them.
    """
    spans = repeated_spans(documents, window, key, text)
    cut = F.arrow_udf(_without, "kept string, n_words long, n_removed long")
    return documents.select(key, text).join(spans, key, "left") \
        .select(key, cut(F.col(text), F.col("spans")).alias("cut")).select(key, "cut.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that an earlier document holds.

    Returns ``doc_id, n_words, n_removed, kept_sha256`` for every document.
    """
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
