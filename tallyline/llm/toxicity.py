"""Toxicity classifier: a convolutional network over hashed word embeddings.

A word's embedding is the sum of learned vectors for the word and for its first four and
five bytes, all found by hashing, so inflected forms share what was learned.  Filters one,
two and three words wide slide over the whole text, the strongest response of each filter
is kept, and a logistic layer weighs them.

Training starts on a bounded sample.  From there many learners go on, each over its own part of all
labelled documents, and what they changed is averaged.

Scores are calibrated by language: for each language the raw threshold that separates the
training labels best is moved to 0.5.  The language is guessed from common function words
in the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.samples import fold_of, labelled_sample
from tallyline.llm.words import byte_set, pieces, split_words
from tallyline.sources.tables import read_table

BUCKETS = 1 << 16
SIZE = 8
FILTERS = 12  # of each width
WIDTHS = (1, 2, 3)
HEADS = (None, 4, 5)
BATCH = 32  # documents in one step of training
LEARNERS = 48
BLOCK = 1 << 15  # weights that are averaged together
STEPS_PER_UNIT = 100  # of log odds, when documents are counted for thresholds
LETTERS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

# Common function words by which a text's language is guessed.
FUNCTION_WORDS = {
    "en": "the and of to in is that was for with",
    "de": "der die und das ist nicht von mit den ein",
    "fr": "le la les et des est une dans du pour",
    "es": "el los las que y una por con del se",
}


def _function_word_hashes() -> list[np.ndarray]:
    out = []
    for line in FUNCTION_WORDS.values():
        _, data, offsets = next(pieces(pa.array([line])))
        out.append(split_words(data, offsets, LETTERS, lower=True).hashes())
    return out


def embed_numbers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vector numbers of each word, word bounds of each text, and each text's language number.

    Every text is followed by empty words, as many as the widest filter reaches past its end.
    """
    words = split_words(data, offsets, LETTERS, lower=True)
    gap = max(WIDTHS) - 1
    texts = np.arange(len(offsets))
    place = np.arange(len(words.start)) + gap * np.repeat(texts[:-1], words.counts)
    bounds = words.bounds + gap * texts
    numbers = np.full((int(bounds[-1]), len(HEADS)), len(HEADS) * BUCKETS, np.int32)
    for k, head in enumerate(HEADS):
        hashes = words.hashes(head)
        numbers[place, k] = (hashes % np.uint64(BUCKETS)).astype(np.int32) + k * BUCKETS
        if head is None:
            known = np.stack([np.diff(np.searchsorted(np.flatnonzero(np.isin(hashes, own)), words.bounds))
                              for own in _function_word_hashes()])
    return numbers, bounds, known.argmax(0)


@dataclass
class ToxicityModel:
    """Network weights, and for each language the raw log odds that count as probability 0.5."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    offsets: np.ndarray
    layer: np.ndarray
    bias: float
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS)))
    training: bool = False
    slopes: dict[str, np.ndarray] = field(default_factory=dict)  # summed squares, by which training slows down

    def weights(self) -> np.ndarray:
        return np.concatenate([self.vectors.ravel(), *(f.ravel() for f in self.filters), self.offsets.ravel(), self.layer,
                               np.array([self.bias], np.float32)])

    def change(self, by: np.ndarray) -> None:
        """Add to all weights, in the order of ``weights``."""
        at = 0
        for part in (self.vectors, *self.filters, self.offsets, self.layer):
            part += by[at:at + part.size].reshape(part.shape)
            at += part.size
        self.bias += float(by[at])

    def respond(self, numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each text and, while training, the word where it begins.

        Responses below zero count as zero; texts without words respond with zero.
        """
        embedded = sum(self.vectors[numbers[:, k]] for k in range(len(HEADS)))
        gap, n = max(WIDTHS) - 1, len(bounds) - 1
        best = np.zeros((n, FILTERS * len(WIDTHS)), np.float32)
        where = np.zeros((n, FILTERS * len(WIDTHS)), np.int64)
        full = np.flatnonzero(np.diff(bounds) > gap)
        if not len(full):
            return best, where
        for w, width in enumerate(WIDTHS):
            span = len(embedded) - width + 1
            out = np.zeros((span, FILTERS), np.float32)
            for j in range(width):
                out += embedded[j:j + span] @ self.filters[w][j]
            out += self.offsets[w]
            for back in range(1, gap + 1):  # no filter begins on the empty words between texts
                at = bounds[1:] - back
                out[at[(at >= 0) & (at < span)]] = 0
            own = slice(w * FILTERS, (w + 1) * FILTERS)
            best[full, own] = np.maximum(np.maximum.reduceat(out, bounds[full]), 0)
            if self.training:
                for i in full:
                    where[i, own] = bounds[i] + out[bounds[i]:bounds[i + 1]].argmax(0)
        return best, where

    def log_odds(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Raw log odds and language number of each text."""
        odds, language = np.full(len(texts), self.bias), np.zeros(len(texts), np.int64)
        for row, data, offsets in pieces(texts):
            numbers, bounds, spoken = embed_numbers(data, offsets)
            odds[row:row + len(spoken)] += self.respond(numbers, bounds)[0] @ self.layer
            language[row:row + len(spoken)] = spoken
        return odds, language

    def scores(self, texts: pa.Array) -> pa.Array:
        """Calibrated probability of label 1 for each whole text, null and empty ones included."""
        odds, language = self.log_odds(texts)
        return pa.array(1 / (1 + np.exp(-np.clip(odds - self.thresholds[language], -30, 30))))


def _batches(docs: list[np.ndarray], order: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for chosen in np.split(order, range(size, len(order), size)):
        yield chosen, np.concatenate([docs[i] for i in chosen]), np.cumsum([0, *(len(docs[i]) for i in chosen)])


def learn(model: ToxicityModel, numbers: np.ndarray, bounds: np.ndarray, labels: np.ndarray, rate: float = 0.1) -> None:
    """Move all weights one step towards the labels of some documents."""
    vectors, bias = model.vectors, np.array([model.bias], np.float32)

    def step(name: str, value: np.ndarray, slope: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        total = model.slopes.setdefault(name, np.full_like(value, 1e-4))
        total[rows] += slope ** 2
        value[rows] -= rate * slope / np.sqrt(total[rows])

    model.training = True
    best, where = model.respond(numbers, bounds)
    model.training = False
    error = 1 / (1 + np.exp(-np.clip(best @ model.layer + bias[0], -30, 30))) - labels
    back = error[:, None] * model.layer * (best > 0)
    step("layer", model.layer, best.T @ error)
    step("bias", bias, error.sum(keepdims=True))
    model.bias = float(bias[0])
    rows, slopes = [], []
    for w, width in enumerate(WIDTHS):
        own = slice(w * FILTERS, (w + 1) * FILTERS)
        at, part = where[:, own], back[:, own]
        old = model.filters[w].copy()
        slope = np.zeros_like(old)
        for j in range(width):
            ids = numbers[np.minimum(at + j, len(numbers) - 1)]
            slope[j] = np.einsum("dfs,df->sf", vectors[ids].sum(2), part)
            rows.append(ids.reshape(-1))
            slopes.append(np.repeat((part[..., None] * old[j].T).reshape(-1, SIZE), len(HEADS), 0))
        step(f"filter{w}", model.filters[w], slope)
        step(f"offset{w}", model.offsets[w], part.sum(0))
    touched, at = np.unique(np.concatenate(rows), return_inverse=True)
    total = np.zeros((len(touched), SIZE), np.float32)
    np.add.at(total, at, np.concatenate(slopes))
    step("vectors", vectors, total, touched)
    vectors[-1] = 0


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 6, rate: float = 0.1, batch: int = BATCH,
        seed: int = 11) -> ToxicityModel:
    """Train the network, then calibrate a threshold for each language; equal input gives an equal model.

    Without any labelled text nothing counts as toxic: every score is the same, below one half.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (len(HEADS) * BUCKETS + 1, SIZE)).astype(np.float32)
    vectors[-1] = 0
    filters = [rng.normal(0, 0.5, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    model = ToxicityModel(vectors, filters, np.zeros((len(WIDTHS), FILTERS), np.float32),
                          rng.normal(0.3, 0.1, FILTERS * len(WIDTHS)).astype(np.float32), 0.0)
    labels = np.asarray(labels, np.float32)
    if not len(labels):
        model.layer[:], model.bias = 0, -1.0
        return model
    docs = []
    for _, data, offsets in pieces(texts):
        numbers, bounds, _ = embed_numbers(data, offsets)
        docs += np.split(numbers, bounds[1:-1])
    for _ in range(epochs):
        for chosen, numbers, bounds in _batches(docs, rng.permutation(len(docs)), batch):
            learn(model, numbers, bounds, labels[chosen], rate)
    model.thresholds = calibrate(*model.log_odds(texts), labels)
    return model


def calibrate(odds: np.ndarray, language: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Per language, the middle of the gap in raw log odds where fewest training labels are wrong.

    ``counts`` says how many documents each entry stands for.  A language that lacks one of the labels
    keeps threshold 0.
    """
    out = np.zeros(len(FUNCTION_WORDS))
    counts = np.ones(len(odds)) if counts is None else counts
    for k in range(len(out)):
        own = language == k
        if len(set(labels[own])) < 2:
            continue
        value, at = np.unique(odds[own], return_inverse=True)
        toxic, clean = (np.bincount(at, counts[own] * (labels[own] == y), len(value)) for y in (1, 0))
        wrong = np.cumsum(toxic)[:-1] + np.cumsum(clean[::-1])[::-1][1:]
        if not len(wrong):
            out[k] = value[0]
            continue
        cuts = np.flatnonzero(wrong == wrong.min())
        cut = cuts[np.diff(value)[cuts].argmax()]
        out[k] = (value[cut] + value[cut + 1]) / 2
    return out


def _go_on(model: ToxicityModel):
    """What one learner changes in the model by its documents, in blocks of weights."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rows = deepcopy(model), 0
        for batch in batches:
            labels = batch["label"].to_numpy().astype(np.float32)
            for row, data, offsets in pieces(batch["text"]):
                numbers, bounds, _ = embed_numbers(data, offsets)
                docs = np.split(numbers, bounds[1:-1])
                for chosen, numbers, bounds in _batches(docs, np.arange(len(docs)), BATCH):
                    learn(own, numbers, bounds, labels[row + chosen])
            rows += len(labels)
        if rows:
            change = (own.weights() - model.weights()).astype(np.float16)
            blocks = [change[at:at + BLOCK].tobytes() for at in range(0, len(change), BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([rows] * len(blocks), pa.int64()),
                                              pa.array(blocks, pa.binary())], ["block", "rows", "change"])

    return read


def _mean_change(block: pa.Table) -> pa.Table:
    rows = block["rows"].to_numpy()
    total = sum(n * np.frombuffer(change.as_py(), np.float16).astype(np.float64) for n, change in zip(rows, block["change"]))
    return pa.table({"block": block["block"][:1], "change": pa.array([(total / rows.sum()).astype(np.float32).tobytes()], pa.binary())})


def learn_from_all(model: ToxicityModel, documents: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Continue training on every labelled document, then set the thresholds by all of them.

    Documents are dealt to learners by their key and taken in a fixed order, so equal tables give an
    equal model.  Only weights and counts by language, label and step of log odds reach the driver.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    # Texts are shuffled once: the join keeps the learners' partitions.
    dealt = texts.repartition(LEARNERS, "doc_id").join(known.repartition(LEARNERS, "doc_id").hint("shuffle_hash"), "doc_id") \
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    changes = dealt.select("text", "label").mapInArrow(_go_on(model), "block int, rows long, change binary") \
        .groupBy("block").applyInArrow(_mean_change, "block int, change binary").collect()
    model = replace(deepcopy(model), slopes={})
    if not changes:
        return model
    model.change(np.concatenate([np.frombuffer(row.change, np.float32) for row in sorted(changes, key=lambda row: row.block)]))

    def place(text: pa.Array) -> pa.Array:
        odds, language = model.log_odds(text)
        return pa.array(np.round(odds * STEPS_PER_UNIT).astype(np.int64) * len(FUNCTION_WORDS) + language)

    counts = texts.select("doc_id", F.arrow_udf(place, "long")("text").alias("place")).join(known, "doc_id") \
        .groupBy("place", "label").count().toArrow()
    step, language = np.divmod(counts["place"].to_numpy(), len(FUNCTION_WORDS))
    model.thresholds = calibrate(step / STEPS_PER_UNIT, language, counts["label"].to_numpy(), counts["count"].to_numpy())
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Column function: probability that a text is toxic."""
    return F.arrow_udf(model.scores, "double")(text)


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 5000,
          max_chars: int = 20_000) -> ToxicityModel:
    """Fit on all labelled documents.

    Training begins with at most ``rows`` of them, of up to ``max_chars`` characters each.
    """
    sample = labelled_sample(documents, labels, label, rows, max_chars)
    return learn_from_all(fit(sample["text"].combine_chunks(), sample["label"].to_numpy()), documents, labels, label)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out.

    Labels of documents whose key falls in fold 0 of 5 are never learned from.  Returns
    ``doc_id, held_out, score, predicted``; texts without words get the bias's score.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = train(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
