"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for the rest.

The patterns find credentials with a known form.  The random field tags every word as the
beginning of a secret, inside one, or outside, from the word's shape, the words beside it
and how much of the file looks like code, and so finds credentials in other surroundings.
It learns from what the patterns find in a bounded sample.

Decoding is exact.  Where a word's score for "outside" exceeds what any neighbours could
make up for, the best path surely passes "outside", so only the stretches between such
words go through the Viterbi algorithm, all of them at once.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.samples import least_hashes
from tallyline.llm.staging import staged
from tallyline.llm.words import Words, byte_set, pieces, split_words
from tallyline.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+", re.A)
LEAST = {"assign": 8, "access": 16, "hex": 32}  # characters of the secret itself
FOUND_BY_MODEL = "model"
KINDS = [*LEAST, FOUND_BY_MODEL]

OUTSIDE, BEGIN, INSIDE = range(3)
NEIGHBOUR_BUCKETS = 1 << 12
SHAPES = 8 * 4 * 4 * 3 * 3
WEIGHTS = 3 * SHAPES + 2 * NEIGHBOUR_BUCKETS + 4 + 1
PADDING = WEIGHTS - 1
CHUNK = 12  # words learned from at once
ALONE = 0.4  # share of words that are learned without their neighbours, so that their own shape counts

_HEX = byte_set((0x30, 0x39), (0x61, 0x66))
_DIGIT = byte_set((0x30, 0x39))
_UPPER = byte_set((0x41, 0x5A))
_MARK = byte_set((0x2B, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x5F, 0x5F))
_TAGGED = _MARK | byte_set((0x2E, 0x2E), (0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(flags, dtype=np.int32)))


def _characters(data: np.ndarray) -> np.ndarray:
    """How many characters begin before each byte, and in all."""
    return _sums((data & 0xC0) != 0x80)


def pattern_spans(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str, int, int, int]]:
    """``text, kind, start, end, value`` in code points of every pattern match of sufficient length.

    ``value`` is where the secret itself begins.
    """
    out = []
    inside = np.concatenate(([False], _HEX[data], [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    long = end - start >= LEAST["hex"]
    if long.any():
        start, end = start[long], end[long]
        owner, before = np.searchsorted(offsets, start, "right") - 1, _characters(data)
        first = before[start] - before[offsets[owner]]
        out += [(i, "hex", a, b, a) for i, a, b in zip(owner.tolist(), first.tolist(), (first + end - start).tolist())]
    signs = np.unique(np.searchsorted(offsets, np.flatnonzero((data == 0x3A) | (data == 0x3D) | (data == 0x4B)), "right") - 1)
    for i in signs.tolist():
        raw = data[offsets[i]:offsets[i + 1]].tobytes()
        if b"AKIA" in raw or b"=" in raw or b":" in raw:
            text = raw.decode()
            out += [(i, "assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
            out += [(i, "access", *m.span(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    return out


def _covered(spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the separate stretches that ``start, kind, end`` spans cover."""
    starts, ends = [], []
    for low, _, high in sorted(spans):
        if ends and low < ends[-1]:
            ends[-1] = max(ends[-1], high)
        else:
            starts.append(low)
            ends.append(high)
    return starts, ends


def observe(words: Words) -> np.ndarray:
    """Numbers of the weights that apply to each word: its shape, its neighbours' shapes and names, its file."""
    data, start, end = words.data, words.start, words.end
    size = end - start
    digit, upper, mark = (_sums(m[data]) for m in (_DIGIT, _UPPER, _MARK))
    change = _sums(np.concatenate(([False], _DIGIT[data[1:]] != _DIGIT[data[:-1]]))[:len(data)])
    digits, uppers = digit[end] - digit[start], upper[end] - upper[np.minimum(start + 1, end)]
    length = np.minimum(np.log2(np.maximum(size, 1)).astype(np.int64), 7)
    shape = length * 4 + np.where(digits == 0, 0, 1 + np.minimum(3 * digits // (size + 1), 2))
    shape = shape * 4 + np.minimum(change[end] - change[np.minimum(start + 1, end)], 6) // 2
    shape = shape * 3 + np.where(uppers == 0, 0, np.where(uppers < size - 1, 1, 2))
    shape = shape * 3 + np.minimum(mark[end] - mark[start], 2)
    name = (words.hashes() % np.uint64(NEIGHBOUR_BUCKETS)).astype(np.int64)
    n, counts = len(start), words.counts
    coded = np.diff(_sums(digits > 0)[words.bounds]) / np.maximum(counts, 1)
    out = np.full((n, 6), PADDING, np.int64)
    out[:, 0] = shape
    out[1:, 1], out[:-1, 2] = SHAPES + shape[:-1], 2 * SHAPES + shape[1:]
    out[1:, 3], out[:-1, 4] = 3 * SHAPES + name[:-1], 3 * SHAPES + NEIGHBOUR_BUCKETS + name[1:]
    firsts, lasts = words.bounds[:-1][counts > 0], words.bounds[1:][counts > 0] - 1
    out[firsts, 1] = out[firsts, 3] = out[lasts, 2] = out[lasts, 4] = PADDING
    out[:, 5] = np.repeat(PADDING - 4 + np.searchsorted([0.02, 0.1, 0.3], coded), counts)
    return out


@dataclass
class SecretModel:
    """Weights of each observation for the three tags, and of each step from tag to tag."""

    weights: np.ndarray
    steps: np.ndarray

    def emit(self, seen: np.ndarray) -> np.ndarray:
        return sum(self.weights[seen[:, k]] for k in range(seen.shape[1]))

    def tags(self, words: Words) -> np.ndarray:
        """The most probable tag of every word; texts are preceded and followed by "outside"."""
        scores = self.emit(observe(words))
        out = np.zeros(len(scores), np.int8)
        slack = (self.steps[:, BEGIN:] - self.steps[:, :BEGIN]).max(0) + (self.steps[BEGIN:] - self.steps[:BEGIN]).max(1)
        open_ = np.flatnonzero((scores[:, BEGIN:] + slack).max(1) >= scores[:, OUTSIDE])
        if not len(open_):
            return out
        text = np.searchsorted(words.bounds, open_, "right")
        first = np.flatnonzero(np.concatenate(([True], (open_[1:] != open_[:-1] + 1) | (text[1:] != text[:-1]))))
        length = np.diff(np.append(first, len(open_)))
        order = np.argsort(-length, kind="stable")
        begin, length = open_[first[order]], length[order]
        best = self.steps[OUTSIDE] + scores[begin]
        back = []
        for t in range(1, int(length[0])):
            n = int(np.searchsorted(-length, -t))  # stretches longer than t
            paths = best[:n, :, None] + self.steps
            back.append(paths.argmax(1).astype(np.int8))
            best[:n] = paths.max(1) + scores[begin[:n] + t]
        tag = (best + self.steps[:, OUTSIDE]).argmax(1).astype(np.int8)
        out[begin + length - 1] = tag
        for t in range(int(length[0]) - 1, 0, -1):
            n = len(back[t - 1])
            tag[:n] = back[t - 1][np.arange(n), tag[:n]]
            out[begin[:n] + t - 1] = tag[:n]
        return out

    def spans(self, texts: pa.Array) -> pa.Array:
        """Sorted ``kind, start, end`` spans of each whole text; null and empty texts have none."""
        found: dict[int, list[tuple[int, int, int]]] = {}
        for row, data, offsets in pieces(texts):
            for i, kind, low, high, _ in pattern_spans(data, offsets):
                found.setdefault(row + i, []).append((low, KINDS.index(kind), high))
            words = split_words(data, offsets, _TAGGED)
            tag = self.tags(words)
            begins = np.flatnonzero((tag == BEGIN) | (tag == INSIDE) & (np.concatenate(([0], tag[:-1])) == OUTSIDE))
            if not len(begins):
                continue
            owner, before = np.searchsorted(words.bounds, begins, "right") - 1, _characters(data)
            first = before[words.start[begins]] - before[offsets[owner]]
            taken: dict[int, tuple[list[int], list[int]]] = {}
            for at, i, low in zip(begins.tolist(), owner.tolist(), first.tolist()):
                last = at
                while last + 1 < words.bounds[i + 1] and tag[last + 1] == INSIDE:
                    last += 1
                high = low + len(data[words.start[at]:words.end[last]].tobytes().decode().rstrip("."))
                own = found.setdefault(row + i, [])
                if i not in taken:
                    taken[i] = _covered(own)
                starts, ends = taken[i]
                near = bisect_right(ends, low)  # the first stretch that ends behind the span's start
                if low < high and (near == len(ends) or high <= starts[near]):
                    own.append((low, KINDS.index(FOUND_BY_MODEL), high))
        kinds = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(found.get(i, ()))] for i in range(len(texts))]
        return pa.array(kinds, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))


def _labelled(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of observed words with the tags that the patterns give them."""
    seen, tags = [], []
    for _, data, offsets in pieces(texts):
        words = split_words(data, offsets, _TAGGED)
        if not len(words.start):
            continue
        tag = np.zeros(len(words.start), np.int8)
        for i, _, _, high, low in pattern_spans(data, offsets):
            text = data[offsets[i]:offsets[i + 1]].tobytes().decode()
            low, high = (offsets[i] + len(text[:x].encode()) for x in (low, high))
            first, last = np.searchsorted(words.end, low, "right"), np.searchsorted(words.start, high)
            tag[first:last] = INSIDE
            tag[first] = BEGIN
        found = observe(words)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            for low in range(a, b, CHUNK):
                high = min(low + CHUNK, b)
                seen.append(np.pad(found[low:high], ((0, CHUNK - high + low), (0, 0)), constant_values=PADDING))
                tags.append(np.pad(tag[low:high], (0, CHUNK - high + low)))
    return (np.stack(seen), np.stack(tags).astype(np.int64)) if seen else (np.zeros((0, CHUNK, 6), np.int64), np.zeros((0, CHUNK), np.int64))


def fit(texts: pa.Array, epochs: int = 12, rate: float = 0.3, batch: int = 64, seed: int = 3) -> SecretModel:
    """Maximise the likelihood of the patterns' tags; chunks with secrets are seen with four times as many others."""
    rng = np.random.default_rng(seed)
    weights, steps = np.zeros((WEIGHTS, 3)), np.zeros((3, 3))
    weights[PADDING - 4:PADDING, OUTSIDE] = 2
    seen, tags = _labelled(texts)
    some = tags.any(1)
    others = rng.permutation(np.flatnonzero(~some))[:4 * max(int(some.sum()), 50)]
    chosen = np.concatenate((np.flatnonzero(some), others))
    seen, tags = seen[chosen], tags[chosen]
    past_weights, past_steps = np.full_like(weights, 1e-3), np.full_like(steps, 1e-3)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(tags)), max(1, len(tags) // batch)):
            x, y = seen[part], tags[part]
            if not len(y):
                continue
            x[..., 1:5][rng.random(y.shape) < ALONE] = PADDING
            scores = weights[x].sum(2)
            ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0] + steps[OUTSIDE]
            behind[:, -1] = steps[:, OUTSIDE]
            for t in range(1, CHUNK):
                ahead[:, t] = scores[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, 1)
                behind[:, -1 - t] = np.logaddexp.reduce(steps + (scores[:, -t] + behind[:, -t])[:, None], 2)
            whole = np.logaddexp.reduce(ahead[:, -1] + behind[:, -1], 1)[:, None, None]
            slope = np.exp(ahead + behind - whole) - np.eye(3)[y]
            pairs = np.exp(ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None] - whole[..., None]).sum((0, 1))
            np.add.at(pairs, (y[:, :-1], y[:, 1:]), -1)
            total = np.zeros_like(weights)
            np.add.at(total, x.reshape(-1), np.repeat(slope.reshape(-1, 3), x.shape[2], 0))
            total[PADDING] = 0
            for value, past, change in ((weights, past_weights, total), (steps, past_steps, pairs)):
                past += change ** 2
                value -= rate * change / np.sqrt(past)
    return SecretModel(weights.astype(np.float32), steps.astype(np.float32))


def _holds_secret(text: Column) -> Column:
    """Whether one of the patterns matches; the plain searches spare most texts the slow expression."""
    lower = F.lower(text)
    named = reduce(or_, (lower.contains(word) for word in ("passw", "secret", "token", "api_key", "apikey")))
    assign = text.rlike(r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}""")
    return (named & assign) | (text.contains("AKIA") & text.rlike("AKIA[A-Z0-9]{12}")) | text.rlike("[0-9a-f]{32}")


def train(documents: DataFrame, key: str = "doc_id", text: str = "text", rows: int = 2000, max_chars: int = 20_000) -> SecretModel:
    """Fit on at most ``rows`` documents with a secret that the patterns find, and a quarter as many others.

    Documents of more than ``max_chars`` characters are left out.  They are chosen by the hash
    of their key and text, and only those texts are then fetched; equal rows are learned from once.
    """
    short = documents.select(F.col(text).alias("text"), F.xxhash64(key, text).alias("name")).where(F.length("text") <= max_chars)
    named = staged(short.select("name", _holds_secret(F.col("text")).alias("holds")).distinct(), "secret-sample")
    chosen = least_hashes(named, "holds", "name", [], rows).where(F.col("holds") | (F.col("place") <= rows // 4)).select("name")
    sample = short.join(F.broadcast(chosen), "name", "left_semi").dropDuplicates(["name"]).toArrow()
    return fit(sample.sort_by("name")["text"].combine_chunks())


def secret_spans(text: Column, model: SecretModel) -> Column:
    """Column function: array of ``kind, start, end`` (code points, end exclusive), sorted by start, then kind."""
    return F.arrow_udf(model.spans, "array<struct<kind string, start long, end long>>")(text)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in all documents.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``: matches of each
    pattern, a digest of their spans, and all spans with those the model adds.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", secret_spans(F.col("text"), train(documents)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in LEAST), F.sha2(_written(
        F.filter("found", lambda s: s["kind"] != FOUND_BY_MODEL)).cast("binary"), 256).alias("base_sha256"),
        _written(F.col("found")).alias("spans"))
