"""Repeated passages against a brute-force search; all texts are made up."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tallyline.llm.passages import ANCHOR_WORDS, remove_repeated_passages
from tallyline.llm.words import ngrams, split_words


def brute(rows, window):
    words = [(k, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in rows]
    first = {}
    for k, w in words:
        for i in range(len(w) - window + 1):
            run = tuple(w[i:i + window])
            if k is not None:
                first[run] = min(first.get(run, k), k)
    out = []
    for k, w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if k is not None and first[tuple(w[i:i + window])] < k:
                gone.update(range(i, i + window))
        out.append((k, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    passages = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(5, 40))) for _ in range(12)]
    rows = [(i, "\n".join(rng.choices(passages, k=rng.randint(1, 4)) + [f"own{i} é x"])) for i in range(120)]
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "short text"), (904, "w " * 5000), (905, "w " * 40), (None, passages[0])]
    rows += [(906, passages[1]), (906, passages[1])]
    random.Random(6).shuffle(rows)
    frame = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, spans string")
    for window in (13, 5):
        got = sorted((tuple(r) for r in remove_repeated_passages(frame.repartition(5), window).collect()), key=str)
        assert got == brute(rows, window)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_different_runs_around_a_frequent_phrase_stay(spark):
    words = random.Random(7).choices("abcdefghijklmnopqrstuvwxyz", k=400_000)
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    at = int(ngrams(split_words(data, np.array([0, len(data)])).hashes(), ANCHOR_WORDS)[:-ANCHOR_WORDS].argmin())
    phrase = " ".join(words[at:at + ANCHOR_WORDS])  # its hash is so small that nearly all runs meet on it
    own = [F.concat(F.lit(f"{i}x"), F.col("doc_id")) for i in range(13 - ANCHOR_WORDS)]
    frame = spark.range(400_000).withColumnRenamed("id", "doc_id").repartition(8).select("doc_id", F.concat_ws(" ", F.lit(phrase), *own).alias("text"))
    assert remove_repeated_passages(frame).where("n_removed > 0").count() == 0
