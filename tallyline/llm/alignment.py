"""Alignment of two tokenizers over a corpus: which ids of one stand where which ids of the other do.

Both tokenizers' ids cover the same bytes of a text.  Where tokens of both end together, the
text is cut into groups; inside a group every two tokens that share a byte are linked.

Most groups are one token of each tokenizer with equal bytes.  A map from each first id to
the second id of the same bytes, worked out once from the vocabularies, lets such groups be
counted in a vector as long as the vocabulary.  Only the links of other groups are counted as
pairs, summed in each batch before they are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyline.llm.staging import staged
from tallyline.llm.text_parts import BytePairs, PartMemory
from tallyline.sources.tables import read_table

# Pairs with at least this share of all links are looked up in each task; at most 1 / share of them exist.
FREQUENT_SHARE = 2e-6
SLICE_BYTES = 4_000_000
REMEMBERED_PARTS = 150_000  # about 80 MB in each worker process


class Part(NamedTuple):
    """The aligned tokens of one part of a text."""

    n_a: int
    n_b: int
    n_groups: int
    groups: bytes  # `a1,a2|b1;a3|b2,b3;`
    exact: bytes  # first ids of the groups that the map covers
    pairs: bytes  # both ids of each link in all other groups


class TokenizerPair:
    """A byte-level BPE and a sentencepiece model with byte fallback.  Texts begin with the space
    that the second one adds by itself."""

    def __init__(self, first: str, second: str):
        self.a, self.b = BytePairs(first, special=False), SentencePieceProcessor(model_file=second)
        special, letters = self.a.tokenizer.get_added_tokens_decoder(), {c: b for b, c in self.a.letters.items()}
        a_bytes = [b""] * self.a.tokenizer.get_vocab_size()
        for token, i in self.a.tokenizer.get_vocab().items():
            if i not in special:
                a_bytes[i] = bytes(letters[c] for c in token)
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        by_bytes = {t: i for i, t in enumerate(b_bytes) if self.b.is_byte(i)} \
            | {t: i for i, t in enumerate(b_bytes) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        self.same = np.array([by_bytes.get(t, -1) if t else -1 for t in a_bytes], np.int64)
        self.id_type = id_type(first, second)
        self.bytes = a_bytes, b_bytes
        self.sizes = [np.array([len(t) for t in table], np.int64) for table in self.bytes]
        # Each id as text with what may follow it: "," or "|" for the first tokenizer, "," or ";" for the second.
        self.texts = [b"%d%c" % (i, end) for table, ends in zip(self.bytes, (b",|", b",;")) for end in ends for i in range(len(table))]

    def describe(self, texts: list[str]) -> list[Part | None]:
        """Align parts of texts; None where a tokenizer does not give back a part's bytes."""
        raw = [t.encode() for t in texts]
        ids = self.a.ids(texts), [i[2:] for i in self.b.encode(["\n" + t for t in texts])]  # without the added space
        if all(b"".join(map(table.__getitem__, chain.from_iterable(parts))) == b"".join(raw) for parts, table in zip(ids, self.bytes)):
            return list(self._align(*ids))
        given = [[b"".join(map(table.__getitem__, part)) == t for part, t in zip(parts, raw)] for parts, table in zip(ids, self.bytes)]
        good = [i for i, (x, y) in enumerate(zip(*given)) if x and y]
        out: list[Part | None] = [None] * len(texts)
        for i, part in zip(good, self._align([ids[0][i] for i in good], [ids[1][i] for i in good])):
            out[i] = part
        return out

    def _align(self, first: list[list[int]], second: list[list[int]]) -> Iterator[Part]:
        count = [np.fromiter(map(len, parts), np.int64, len(parts)) for parts in (first, second)]
        a, b = (np.fromiter(chain.from_iterable(parts), np.int64, int(n.sum())) for parts, n in zip((first, second), count))
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        # Every byte position where a token ends closes one link: that of the two tokens before it.
        ends = np.zeros((int(end_a[-1]) if len(a) else 0) + 1, np.uint8)
        ends[end_a] += 1
        ends[end_b] += 2
        at = np.flatnonzero(ends)
        ends = ends[at]
        link_a, link_b = a[np.cumsum(ends != 2) - (ends != 2)], b[np.cumsum(ends != 1) - (ends != 1)]
        last = np.flatnonzero(ends == 3)  # the last link of each group
        size = np.diff(last, prepend=-1)
        exact = last[(size == 1) & (self.same[link_a[last]] == link_b[last])]
        other = np.ones(len(at), bool)
        other[exact] = False
        # The ids as text, group by group, those of the first tokenizer before those of the second.
        group_a, group_b = np.searchsorted(at[last], end_a), np.searchsorted(at[last], end_b)
        n_a, n_b = len(self.bytes[0]), len(self.bytes[1])
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + n_a * (np.diff(group_a, append=-1) != 0)
        order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b + 2 * n_a + n_b * (np.diff(group_b, append=-1) != 0)
        tokens = [np.concatenate(([0], np.cumsum(n))) for n in count]
        links = np.searchsorted(at, np.concatenate(([0], end_a))[tokens[0]], "right")
        names, bounds = order.tolist(), (tokens[0] + tokens[1]).tolist()
        groups = np.searchsorted(last, links)
        width = self.id_type.itemsize
        exact_ids, exact_at = link_a[exact].astype(self.id_type).tobytes(), (np.searchsorted(exact, links) * width).tolist()
        pair_ids = np.stack([link_a[other], link_b[other]], axis=1).astype(self.id_type).tobytes()
        pair_at = (np.concatenate(([0], np.cumsum(other)))[links] * 2 * width).tolist()
        for i, (x, y, n) in enumerate(zip(count[0].tolist(), count[1].tolist(), np.diff(groups).tolist())):
            yield Part(x, y, n, b"".join(map(self.texts.__getitem__, names[bounds[i]:bounds[i + 1]])),
                       exact_ids[exact_at[i]:exact_at[i + 1]], pair_ids[pair_at[i]:pair_at[i + 1]])


@cache
def _tokenizers(first: str, second: str) -> tuple[TokenizerPair, PartMemory]:
    """One pair and its memory for each worker process."""
    pair = TokenizerPair(first, second)
    return pair, PartMemory(pair.describe, REMEMBERED_PARTS)


@cache
def id_type(first: str, second: str) -> np.dtype:
    """The smallest integers that hold the ids of both tokenizers."""
    largest = max(BytePairs(first, special=False).tokenizer.get_vocab_size(), SentencePieceProcessor(model_file=second).get_piece_size())
    return np.min_scalar_type(largest - 1).newbyteorder("<")


def _binary(parts: list[bytes], bounds: np.ndarray) -> pa.Array:
    """Join parts; ``bounds`` are the first part of each row and the end."""
    ends = np.concatenate(([0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))))[bounds]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(b"".join(parts))])


def linked_tokens(documents: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups and links of every row: ``key, n_a, n_b, n_groups, groups_sha256, exact, pairs``.

    ``exact`` holds the first ids of groups that are one token of each with equal bytes,
    ``pairs`` both ids of every other link.
    """
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, memory = _tokenizers(first, second)
        for batch in batches:
            for row, entries, at, bounds in memory.read(batch.column(1)):
                failed = np.concatenate(([0], np.cumsum(np.fromiter((e is None for e in entries), bool, len(entries))[at])))
                size = np.diff(bounds)
                whole = failed[bounds[1:]] == failed[bounds[:-1]]
                at, bounds = at[np.repeat(whole, size)], np.concatenate(([0], np.cumsum(size * whole)))
                n_a, n_b, n_groups, groups, exact, pairs = zip(*[e or Part(0, 0, 0, b"", b"", b"") for e in entries]) if entries else [()] * 6
                order = at.tolist()
                numbers = [np.diff(np.concatenate(([0], np.cumsum(np.array(n, np.int64)[at])))[bounds]) for n in (n_a, n_b, n_groups)]
                hashes = [sha256(b"".join(map(groups.__getitem__, order[lo:hi]))[:-1]).hexdigest() if lo < hi else ""
                          for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(hashes)), *map(pa.array, numbers), pa.array(hashes),
                     _binary([exact[i] for i in order], bounds), _binary([pairs[i] for i in order], bounds)],
                    [key, "n_a", "n_b", "n_groups", "groups_sha256", "exact", "pairs"])

    spaced = F.concat(F.lit(" "), F.nullif(F.col(text), F.lit("")))
    return documents.select(key, spaced.alias("text")).mapInArrow(
        run, f"`{key}` {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, exact binary, pairs binary")


def _ids(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column and where each row's begin."""
    _, where, data = column.buffers()
    bounds = np.frombuffer(where, np.int32)[column.offset:column.offset + len(column) + 1] // kind.itemsize
    return np.frombuffer(data, kind, bounds[-1])[bounds[0]:].astype(np.int64), bounds - bounds[0]


def _slices(batches: Iterator[pa.RecordBatch], column: str = "pairs") -> Iterator[pa.RecordBatch]:
    """Batches of at most ``SLICE_BYTES`` in a binary column, or of a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values, row = batch.column(column), 0
        ends = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]
        while row < batch.num_rows:
            last = max(int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1, row + 1)
            yield batch.slice(row, last - row)
            row = last


def count_links(linked: DataFrame, first: str, second: str) -> DataFrame:
    """How often ids are linked in all of ``linked_tokens``: ``a, b, links, same_bytes``."""
    kind = id_type(first, second)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = _tokenizers(first, second)[0].same
        exact = np.zeros(len(same), np.int64)

        def rows(a: np.ndarray, b: np.ndarray, links: np.ndarray, equal: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(links), pa.array(np.full(len(a), equal))],
                                              ["a", "b", "links", "same_bytes"])

        for batch in _slices(batches):
            exact += np.bincount(_ids(batch.column(0), kind)[0], minlength=len(exact))
            codes, links = np.unique(_codes(_ids(batch.column(1), kind)[0]), return_counts=True)
            yield rows(codes >> 32, codes & 0xFFFFFFFF, links, False)
        a = np.flatnonzero(exact)
        yield rows(a, same[a], exact[a], True)

    return linked.select("exact", "pairs").mapInArrow(run, "a long, b long, links long, same_bytes boolean") \
        .groupBy("a", "b").agg(F.sum("links").alias("links"), F.max("same_bytes").alias("same_bytes"))


def _codes(pairs: np.ndarray) -> np.ndarray:
    return pairs[::2] << 32 | pairs[1::2]


def _by_id(ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    table = np.zeros(size, np.int64)
    table[ids] = values
    return table


def align(documents: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align two tokenizers (paths of their files) on every document.

    Returns one row for each row: ``key, n_a, n_b, n_groups, n_links`` (tokens of both, groups
    and links), ``n_best`` (links whose pair is the most frequent one of its second id in all
    documents), ``count_sum`` (those frequencies, summed over the links) and ``groups_sha256``.

    Null and empty texts, and those that a tokenizer does not give back byte for byte, have
    no tokens: their numbers are 0 and their hash is empty.  Repeated rows count each time.
    Other columns are not read.
    """
    linked = staged(linked_tokens(documents, first, second, key, text).withColumn("row", F.monotonically_increasing_id()), "linked_tokens", "zstd")
    pairs = staged(count_links(linked, first, second), "linked_ids")
    best = pairs.groupBy("b").agg(F.max("links").alias("most"))  # as long as the vocabulary at most
    total = pairs.agg(F.sum("links")).first()[0] or 0
    code = (F.shiftleft("a", 32) + F.col("b")).alias("code")
    frequent = pairs.where(F.col("links") >= max(1.0, total * FREQUENT_SHARE)).select(code, "links").toArrow().sort_by("code")
    same = pairs.where("same_bytes").select("a", "b", "links").toArrow()  # as long as the vocabulary at most
    most = best.toArrow()
    kind = id_type(first, second)
    size = 1 << 8 * kind.itemsize if kind.itemsize < 4 else max([0, *same["a"].to_pylist(), *most["b"].to_pylist()]) + 1
    best_of = _by_id(most["b"].to_numpy(), most["most"].to_numpy(), size)
    exact_links = _by_id(same["a"].to_numpy(), same["links"].to_numpy(), size)
    exact_best = exact_links == best_of[_by_id(same["a"].to_numpy(), same["b"].to_numpy(), size)]
    shared = documents.sparkSession.sparkContext.broadcast(
        (frequent["code"].to_numpy(), frequent["links"].to_numpy(), best_of, exact_links, exact_best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links, best_of, exact_links, exact_best = shared.value
        known, links = np.append(known, -1), np.append(links, 0)  # never empty
        order = np.argsort(known)
        known, links = known[order], links[order]

        def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])

        for batch in _slices(batches):
            exact, exact_bounds = _ids(batch.column(1), kind)
            pairs, bounds = _ids(batch.column(2), kind)
            codes, bounds = _codes(pairs), bounds // 2
            place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            found = known[place] == codes
            count = np.where(found, links[place], 0)
            is_best = found & (count == best_of[codes & 0xFFFFFFFF])
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(~found)))[bounds].astype(np.int32)), pa.array(codes[~found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(exact_bounds).astype(np.int64) + np.diff(bounds)),
                 pa.array(per_row(exact_best[exact], exact_bounds) + per_row(is_best, bounds)),
                 pa.array(per_row(exact_links[exact], exact_bounds) + per_row(count, bounds)), rare],
                ["row", "n_links", "n_best", "count_sum", "rare"])

    scores = staged(linked.select("row", "exact", "pairs").mapInArrow(
        run, "row long, n_links long, n_best long, count_sum long, rare array<long>"), "link_scores")
    rare = scores.select("row", F.explode("rare").alias("code")).groupBy("row", "code").count() \
        .join(pairs.select(code, "b", "links"), "code").join(F.broadcast(best), "b").groupBy("row").agg(
            F.sum(F.when(F.col("links") == F.col("most"), F.col("count"))).alias("more_best"),
            F.sum(F.col("links") * F.col("count")).alias("more_links"))
    return linked.drop("exact", "pairs").join(scores.drop("rare"), "row").join(rare, "row", "left").select(
        key, "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_links", F.lit(0))).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the byte-level BPE and the sentencepiece model in ``TOKENIZER_DIR`` on all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                 os.path.join(folder, "piece_bpe_32k.model"))
