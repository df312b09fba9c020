"""Parts of texts that byte-pair tokenizers treat on their own.

Such tokenizers never join a word to the white space after it, nor letters, digits and other
ASCII characters to each other.  A text cut at these borders gives the same tokens as the whole
text, and each distinct part has to be tokenised only once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyline.llm.words import SPACES, Words, byte_set, pieces

BATCH_BYTES = 2_000_000

# A part that a byte-level BPE takes as one word: no white space but a leading space, one kind of character.
ONE_WORD = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")

_KIND = np.full(256, 3, np.uint8)  # 0: beyond Latin letters, 1: letters, 2: digits, 3: other ASCII characters
_KIND[0x80:] = 0
_KIND[byte_set((0x30, 0x39))] = 2
_KIND[byte_set((0x41, 0x5A), (0x61, 0x7A))] = 1

_SPACE_LEADS = byte_set((0xE1, 0xE3))  # first bytes of three-byte white space
_SEPARATORS = byte_set((0x1C, 0x1F))  # white space to some tokenizers


def text_parts(data: np.ndarray, offsets: np.ndarray, unbroken: re.Pattern[bytes] | None = None) -> Words:
    """Cut texts in front of each run of white space and where letters, digits and other ASCII
    characters meet; the parts cover every byte.

    No cut follows a character that may itself be white space, because such runs are split by
    what comes after them, nor an apostrophe, which can begin a suffix.  No cut precedes a
    carriage return, which some vocabularies join to the character before it.  ``unbroken``
    matches strings that are never cut inside.
    """
    kind, space = _KIND[data], SPACES[data]
    lead = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kind[lead] = kind[lead + 1] = 1
    before, after = slice(None, -1), slice(1, None)
    cut = np.zeros(len(data), bool)
    cut[after] = (kind[before] != kind[after]) & (kind[before] > 0) & (kind[after] > 0) & (data[before] != 0x27) & ~space[after] \
        | space[after] & (data[after] != 0x0D)
    cut[after] &= ~space[before] & ~_SEPARATORS[data[before]]
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= ~_SPACE_LEADS[data[:-3]]
    if unbroken:
        for match in unbroken.finditer(data.tobytes()):
            cut[match.start() + 1:match.end()] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(cut)
    return Words(data, offsets, start, np.append(start, len(data))[1:], np.searchsorted(start, offsets), lower=False)


class PartMemory:
    """What ``describe`` says of each distinct part.  Beyond ``limit`` parts, only those of the latest
    run of rows stay remembered."""

    def __init__(self, describe: Callable[[list[str]], list], limit: int, unbroken: re.Pattern[bytes] | None = None):
        self.describe, self.limit, self.unbroken = describe, limit, unbroken
        self.known: dict[int, object] = {}

    def read(self, texts: pa.Array) -> Iterator[tuple[int, list, np.ndarray, np.ndarray]]:
        """``(first row, entries, at, bounds)`` for runs of rows: the parts of row ``i`` of a run are
        ``entries[j]`` for ``j`` in ``at[bounds[i]:bounds[i + 1]]``.  Null texts have no parts."""
        for row, data, offsets in pieces(texts, BATCH_BYTES):
            parts = text_parts(data, offsets, self.unbroken)
            distinct, first, at = np.unique(parts.hashes(), return_index=True, return_inverse=True)
            keys = distinct.tolist()
            new = [i for i, key in enumerate(keys) if key not in self.known]
            begin, end, raw = parts.start[first].tolist(), parts.end[first].tolist(), data.tobytes()
            described = self.describe([raw[begin[i]:end[i]].decode() for i in new])
            self.known.update(zip([keys[i] for i in new], described))
            entries = [self.known[key] for key in keys]
            if len(self.known) > self.limit:
                self.known = dict(zip(keys, entries))
            yield row, entries, at, parts.bounds


class BytePairs:
    """Ids of short texts by a byte-level BPE; single words skip the search for word borders."""

    def __init__(self, path: str, special: bool):
        """``special``: whether the strings of special tokens stand for those tokens."""
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        strings = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()] if special else []
        self.unbroken = re.compile(b"|".join(map(re.escape, strings))) if strings else None
        kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes that stand for themselves
        moved = [b for b in range(0x100) if b not in kept]
        self.letters = {b: chr(b) for b in kept} | {b: chr(0x100 + n) for n, b in enumerate(moved)}
        self.id_type = np.min_scalar_type(self.tokenizer.get_vocab_size() - 1).newbyteorder("<")

    def ids(self, texts: list[str]) -> list[list[int]]:
        words = [t for t in texts if ONE_WORD.fullmatch(t)]
        letters = "\n".join(words).encode().decode("latin-1").translate(self.letters).split(self.letters[0x0A])
        known, tokenize = dict(zip(words, letters)), self.tokenizer.model.tokenize
        return [[token.id for token in tokenize(known[t])] if t in known else self.tokenizer.encode(t, add_special_tokens=False).ids
                for t in texts]
