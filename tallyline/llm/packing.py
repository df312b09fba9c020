"""Packing of tokenised documents into fixed-length training sequences.

Documents become token ids, are cut into pieces of at most one sequence, and the pieces are
packed by first-fit decreasing: longest first, each into the first sequence with room, which
a tournament tree over the room left in each sequence finds in logarithmic time.  Pieces are
dealt by hash into groups of bounded size that are packed independently.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyline.llm.staging import staged
from tallyline.llm.words import Words, byte_set, pieces, split_words
from tallyline.sources.tables import read_table

END_OF_TEXT = 1
GROUP_PIECES = 10_000
BATCH_BYTES = 4_000_000
CACHED_UNITS = 200_000  # about 10 MB in each worker process

_DIGITS = byte_set((0x30, 0x39))
_KIND = np.full(256, 3, np.uint8)  # 0: space, 1: letters, 2: digits, 3: other ASCII characters
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[_DIGITS] = 2
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def _units(data: np.ndarray, offsets: np.ndarray, special: np.ndarray) -> tuple[Words, np.ndarray]:
    """Parts of the texts that are tokenised on their own, and whether each needs the full tokenizer.

    White space, digits and changes between letters and other characters always end a
    tokenizer's word.  Words with apostrophes, characters beyond Latin letters or a special
    token's string, which begin at ``special``, stay whole.
    """
    words = split_words(data, offsets)
    after = np.append(data[1:], np.uint8(0))
    latin = (data == 0xC3) & (after >= 0x80) & (after != 0x97) & (after != 0xB7)
    plain = (data < 0x80) & (data != 0x27) | latin
    plain[1:] |= latin[:-1]
    plain[special] = False
    rest = np.zeros(len(data) + 1, np.int32)
    np.cumsum(~plain, out=rest[1:])
    whole = rest[words.end] > rest[words.start]
    held = np.zeros(len(data) + 1, np.int8)
    held[words.start[whole] + 1] += 1
    held[words.end[whole]] -= 1
    kind = _KIND[data]
    begins = np.zeros(len(data), bool)
    begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    begins &= (kind > 0) & (np.cumsum(held[:-1], dtype=np.int8) == 0)
    begins[words.start] = True
    ends = kind > 0
    ends[:-1] &= begins[1:] | (kind[1:] == 0)
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), lower=True), rest[end] > rest[start]


class TokenIds:
    """Token ids of whole texts by a lower-casing byte-level BPE with word ends.

    Each distinct part of the texts is tokenised once and remembered.  The string of a special
    token stands for that token.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        strings = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, strings)) or b"(?!)")
        self.model = self.tokenizer.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {b: level.pre_tokenize_str(chr(b))[0][0] for b in range(0x80)}
        for b in range(0xC0, 0x100):  # both bytes of a Latin letter
            first, second = level.pre_tokenize_str(chr(b))[0][0]
            self.letters |= {0xC3: first, chr(b).encode()[1]: second}
        self._forget()

    def _forget(self) -> None:
        """Remember only the end mark, which is the first of ``ids``."""
        self.known = np.zeros(0, np.uint64)  # sorted hashes of parts
        self.first, self.size = np.zeros(0, np.int32), np.zeros(0, np.int32)  # where their ids are
        self.ids = np.array([END_OF_TEXT], np.uint32)

    def _unit(self, text: str, whole: bool) -> list[int]:
        if whole:
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return [t.id for t in self.model.tokenize(text.lower().encode().decode("latin-1").translate(self.letters))]

    def _learn(self, hashes: np.ndarray, units: Iterator[list[int]]) -> None:
        """Remember the ids of parts not known so far; ``hashes`` are sorted."""
        ids, size = array("I"), np.zeros(len(hashes), np.int32)
        for i, unit in enumerate(units):
            ids.extend(unit)
            size[i] = len(unit)
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.first = np.insert(self.first, place, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.ids = np.concatenate((self.ids, np.array(ids, np.uint32)))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first row, ids, bounds)``: ``bounds[i]:bounds[i + 1]`` are the ids of that row's text and the end mark."""
        for row, data, offsets in pieces(texts, BATCH_BYTES):
            raw = data.tobytes()
            special = np.array([m.start() for m in self.special.finditer(raw)], np.int64)
            units, whole = _units(data, offsets, special)
            hashes = units.hashes()
            for i in np.unique(np.searchsorted(units.start, special, "right") - 1).tolist():
                hashes[i] = hash(raw[units.start[i]:units.end[i]]) % (1 << 64)  # the case of special tokens counts
            distinct, first, at = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.known) > CACHED_UNITS:
                self._forget()
            new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
            self._learn(distinct[new], (self._unit(raw[units.start[i]:units.end[i]].decode(), whole[i]) for i in first[new].tolist()))
            entry = np.searchsorted(self.known, distinct)
            first_id, sizes = np.append(self.first[entry], np.int32(0)), np.append(self.size[entry], np.int32(1))
            at = np.insert(at.astype(np.int32), units.bounds[1:], len(distinct))
            counts = sizes[at]
            total = np.concatenate(([0], np.cumsum(counts)))
            place = np.repeat(first_id[at] - total[:-1].astype(np.int32), counts)
            place += np.arange(total[-1], dtype=np.int32)
            bounds = total[units.bounds + np.arange(len(offsets))]
            yield row, self.ids[place], bounds


@cache
def _tokenizer(path: str) -> TokenIds:
    """One tokenizer for each worker process."""
    return TokenIds(path)


def token_pieces(documents: DataFrame, tokenizer: str, length: int, key: str = "doc_id", text: str = "text",
                 keep_ids: bool = False) -> DataFrame:
    """Cut every document's ids into runs of ``length``, the last one shorter.

    Returns ``key, start, length, ids_crc32, doc_tokens`` and, if asked for, ``ids``.
    """
    kind = documents.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        for batch in batches:
            for row, ids, bounds in encoder.encode(batch.column(1)):
                tokens = np.diff(bounds)
                n = -(-tokens // length)
                owner = np.repeat(np.arange(len(tokens)), n)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * length
                size = np.minimum(tokens[owner] - start, length)
                at = bounds[owner] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + size).tolist())]
                columns = [batch.column(0).take(pa.array(owner + row)), pa.array(start), pa.array(size),
                           pa.array(crc, pa.int64()), pa.array(tokens[owner])]
                names = [key, "start", "length", "ids_crc32", "doc_tokens"]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(np.append(at, len(ids)).astype(np.int32), ids.astype(np.int32)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    return documents.select(key, text).mapInArrow(cut, schema)


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size: longest first, each into the first bin with room left."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    tree = [room] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, room - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


def pack(documents: DataFrame, tokenizer: str, length: int = 2048, key: str = "doc_id", text: str = "text",
         keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Each document is its text's ids and an end mark, so null and empty texts are one token.
    Returns the pieces of ``token_pieces`` with ``sequence_id`` and ``offset``; pieces in a
    sequence follow each other without gaps.  Other columns are not read; an empty table
    gives no rows.
    """
    cut = staged(token_pieces(documents, tokenizer, length, key, text, keep_ids), "token_pieces")
    groups = max(1, -(-cut.count() // GROUP_PIECES))

    def fill(group: pa.Table) -> pa.Table:
        order = pc.sort_indices(group.select(["length", key, "start", "ids_crc32"]), [
            ("length", "descending"), (key, "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")]).to_numpy()
        bins, offsets = np.empty((2, len(order)), np.int64)
        bins[order], offsets[order] = first_fit_decreasing(group["length"].to_numpy()[order], length)
        first = group["group"][0].as_py() << 32
        return group.drop_columns("group").append_column("sequence_id", pa.array(first + bins)) \
            .append_column("offset", pa.array(offsets))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    return cut.withColumn("group", F.pmod(F.xxhash64(key, "start", F.lit("pack")), F.lit(groups))) \
        .groupBy("group").applyInArrow(fill, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens of the word-level BPE in ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, tables_dir, "documents"), tokenizer)
