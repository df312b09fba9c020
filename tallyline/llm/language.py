"""Language identification by word frequency, backing off to character n-grams.

A word seen in training is scored by its log frequency in each language.  An unseen word is
scored by the longest byte n-grams of it that training has seen: four bytes, else three,
two or one.  Sums over the text give the probability of each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.samples import fold_of, labelled_sample
from tallyline.llm.words import byte_set, pieces, split_words
from tallyline.sources.tables import read_table

LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LONGEST = 4
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _word_grams(data: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``size`` bytes inside the given words as one number, and each word's count of them."""
    counts = np.maximum(end - start - size + 1, 0)
    first = np.cumsum(counts) - counts
    at = np.arange(int(counts.sum())) + np.repeat(start - first, counts)
    key = np.zeros(len(at), np.uint32)
    for j in range(size):
        key = (key << np.uint32(8)) | _LOWER[data[at + j]]
    return key, counts


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted value in sorted ``keys``; ``len(keys)`` where it is missing."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.searchsorted(keys, wanted)
    return np.where(keys[np.minimum(at, len(keys) - 1)] == wanted, at, len(keys))


@dataclass
class Frequencies:
    """Log frequency of each sorted key in each language."""

    keys: np.ndarray
    logs: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, language: np.ndarray, n_languages: int, least: int) -> Frequencies:
        """Add-one smoothed frequencies of keys seen at least ``least`` times."""
        known, at, seen = np.unique(keys, return_inverse=True, return_counts=True)
        counts = np.bincount(at * n_languages + language, minlength=len(known) * n_languages).reshape(-1, n_languages)
        logs = np.log((counts + 1) / (counts.sum(0) + len(known) + 1))
        return cls(known[seen >= least], logs[seen >= least].astype(np.float32))


@dataclass
class LanguageModel:
    languages: list[str]
    words: Frequencies
    grams: list[Frequencies]  # of the longest n-grams first

    def word_scores(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Log score of each word in each language."""
        distinct, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        found = _find(self.words.keys, distinct)
        out = np.zeros((len(distinct), len(self.languages)), np.float32)
        known = found < len(self.words.keys)
        out[known] = self.words.logs[found[known]]
        rest = np.flatnonzero(~known)
        for size, table in zip(range(LONGEST, 0, -1), self.grams):
            key, counts = _word_grams(data, start[first[rest]], end[first[rest]], size)
            place = _find(table.keys, key)
            hit = np.flatnonzero(place < len(table.keys))
            owner = np.repeat(np.arange(len(rest)), counts)[hit]
            n_hits = np.bincount(owner, minlength=len(rest))
            sums = np.stack([np.bincount(owner, table.logs[place[hit], k], len(rest))
                             for k in range(len(self.languages))], 1)
            scored = n_hits > 0
            out[rest[scored]] = sums[scored] / n_hits[scored, None]
            rest = rest[~scored]
        return out[at]

    def predict(self, texts: pa.Array) -> pa.Array:
        """``language, score`` of each whole text; texts that are null or have no letter are ``und`` with 0."""
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for row, data, offsets in pieces(texts):
            words = split_words(data, offsets, LETTERS, lower=True)
            each = self.word_scores(data, words.start, words.end, words.hashes())
            total = np.diff(np.concatenate((np.zeros((1, len(self.languages))), np.cumsum(each, 0, np.float64)))[words.bounds], axis=0)
            ascii_letters = np.concatenate(([0], np.cumsum(LETTERS[data] & (data < 0x80))))[offsets]
            for i in np.flatnonzero(words.counts):
                if ascii_letters[i + 1] == ascii_letters[i] and not any(map(str.isalpha, texts[row + int(i)].as_py())):
                    continue
                odds = np.exp(total[i] - total[i].max())
                names[row + i], scores[row + i] = self.languages[int(odds.argmax())], 1 / odds.sum()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["language", "score"])


def fit(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Count words and byte n-grams by language; words seen once are left to the n-grams."""
    names = sorted(set(languages)) or [UNKNOWN]
    number = np.array([names.index(x) for x in languages], np.int64)
    keys: list[list[np.ndarray]] = [[] for _ in range(LONGEST + 1)]
    owners: list[list[np.ndarray]] = [[] for _ in range(LONGEST + 1)]
    for row, data, offsets in pieces(texts):
        words = split_words(data, offsets, LETTERS, lower=True)
        hashes, owner = words.hashes(), np.repeat(number[row:row + len(words.counts)], words.counts)
        keys[0].append(hashes)
        owners[0].append(owner)
        _, first = np.unique(hashes, return_index=True)
        for size in range(1, LONGEST + 1):
            key, counts = _word_grams(data, words.start[first], words.end[first], size)
            keys[size].append(key)
            owners[size].append(np.repeat(owner[first], counts))
    joined = [(np.concatenate([*k, np.zeros(0, np.uint64 if not n else np.uint32)]), np.concatenate([*o, np.zeros(0, np.int64)]))
              for n, (k, o) in enumerate(zip(keys, owners))]
    return LanguageModel(names, Frequencies.of(*joined[0], len(names), 2),
                         [Frequencies.of(*joined[n], len(names), 1) for n in range(LONGEST, 0, -1)])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Column function: struct of a text's ``language`` and its probability ``score``."""
    return F.arrow_udf(model.predict, "language string, score double")(text)


def train(documents: DataFrame, labels: DataFrame, label: str = "lang", rows: int = 4000,
          max_chars: int = 20_000) -> LanguageModel:
    """Count over at most ``rows`` documents of known language of up to ``max_chars`` characters each."""
    sample = labelled_sample(documents, labels, label, rows, max_chars)
    return fit(sample["text"].combine_chunks(), sample["label"].to_pylist())


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, with a quarter of the documents held out.

    Documents whose key falls in fold 2 of 4 are never learned from.  Returns
    ``doc_id, held_out, lang_pred, score``; texts that are null or have no letter get
    ``und`` and score 0.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    learned = documents.where(~held_out)
    model = train(learned, learned)
    return documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found")) \
        .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
