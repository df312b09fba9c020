"""Quality classifier: supervised subword embeddings.

Each word and each run of three bytes has a learned vector, found by hashing.  A document
is the mean of its word vectors plus the mean of its subword vectors; a softmax layer turns
that into the probability of label 1.  A word that repeats the one before it also counts as
a marker word of its own, so that repetition can be learned whatever is repeated.  The
model is trained by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.samples import fold_of, labelled_sample
from tallyline.llm.words import pieces, split_words
from tallyline.sources.tables import read_table

BUCKETS = 1 << 16
REPEAT = BUCKETS  # the marker word; subwords follow it
FEATURES = 2 * BUCKETS + 1
SIZE = 8


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """Feature numbers of words, markers and subwords, and where each text's begin and end in each."""
    words = split_words(data, offsets)
    hashes = words.hashes()
    again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    again = again[~np.isin(again, words.bounds)]
    grams = np.zeros(max(len(data) - 2, 0), np.uint32)
    for j, step in enumerate((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)):
        grams += data[j:j + len(grams)] * np.uint32(step)
    marks = np.searchsorted(again, words.bounds)
    first = np.minimum(offsets[:-1], len(grams))
    return ([(hashes % np.uint64(BUCKETS)).astype(np.int64), np.full(len(again), REPEAT),
             (grams >> np.uint32(16)).astype(np.int64) + REPEAT + 1],
            [words.bounds[:-1], marks[:-1], first], [words.bounds[1:], marks[1:], np.maximum(first, offsets[1:] - 2)])


@dataclass
class QualityModel:
    """Log odds of label 1 that each feature adds, and those of a text without features."""

    odds: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Probability of label 1 for each whole text; null and empty texts get the prior."""
        out = np.zeros(len(texts))
        for row, data, offsets in pieces(texts):
            numbers, begin, end = features(data, offsets)
            totals = [np.concatenate(([0.0], np.cumsum(self.odds[n]))) for n in numbers]
            sums = [total[b] - total[a] for total, a, b in zip(totals, begin, end)]
            n_words, n_grams = end[0] - begin[0], end[2] - begin[2]
            out[row:row + len(n_words)] = (sums[0] + sums[1]) / np.maximum(n_words, 1) + sums[2] / np.maximum(n_grams, 1)
        return pa.array(1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30))))


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 6, rate: float = 0.3, batch: int = 64,
        seed: int = 7) -> QualityModel:
    """Learn vectors and the softmax layer from labelled texts; equal input gives an equal model."""
    if not len(labels):
        return QualityModel(np.zeros(FEATURES), 0.0)
    docs = []
    for _, data, offsets in pieces(texts):
        numbers, begin, end = features(data, offsets)
        for i in range(len(offsets) - 1):
            n_words, n_grams = (max(int(end[k][i] - begin[k][i]), 1) for k in (0, 2))
            parts = [np.unique(n[a[i]:b[i]], return_counts=True) for n, a, b in zip(numbers, begin, end)]
            docs.append((np.concatenate([p[0] for p in parts]).astype(np.int32), np.concatenate(
                [p[1] / m for p, m in zip(parts, (n_words, n_words, n_grams))]).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (FEATURES, SIZE)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (SIZE, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen_vectors, seen_layer, seen_bias = np.full(FEATURES, 1e-6, np.float32), np.full_like(layer, 1e-6), np.full_like(bias, 1e-6)
    goal = np.eye(2, dtype=np.float32)[np.asarray(labels, np.int64)]
    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for chosen in np.split(order, range(batch, len(order), batch)):
            ids = np.concatenate([docs[i][0] for i in chosen])
            weights = np.concatenate([docs[i][1] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(docs[i][0]) for i in chosen])
            mean = np.stack([np.bincount(owner, vectors[ids, k] * weights, len(chosen)) for k in range(SIZE)], 1).astype(np.float32)
            raw = mean @ layer + bias
            p = np.exp(raw - raw.max(1, keepdims=True))
            error = p / p.sum(1, keepdims=True) - goal[chosen]
            back = error @ layer.T
            for value, seen, slope in ((layer, seen_layer, mean.T @ error / len(chosen)), (bias, seen_bias, error.mean(0))):
                seen += slope ** 2
                value -= rate * slope / np.sqrt(seen)
            touched, at = np.unique(ids, return_inverse=True)
            slope = np.stack([np.bincount(at, weights * back[owner, k], len(touched)) for k in range(SIZE)], 1)
            seen_vectors[touched] += (slope ** 2).mean(1)
            vectors[touched] -= (rate * slope / np.sqrt(seen_vectors[touched])[:, None]).astype(np.float32)
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Column function: probability that a text is of good quality."""
    return F.arrow_udf(model.scores, "double")(text)


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 4000,
          max_chars: int = 50_000) -> QualityModel:
    """Fit on at most ``rows`` labelled documents of up to ``max_chars`` characters each."""
    sample = labelled_sample(documents, labels, label, rows, max_chars)
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality, with a third of the labels held out.

    Labels of documents whose key falls in fold 1 of 3 are never learned from.  Returns
    ``doc_id, held_out, score, predicted``; null and empty texts get the prior's score.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    model = train(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
