"""Held-out accuracy of the text models on invented words, and their results for odd texts."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyline.llm import language, quality, secrets, toxicity
from tallyline.llm.samples import labelled_sample

ODD = [None, "", " \n", "?", "12", "— 12", "x" * 300_000, "\x00", "日本語"]
SYLLABLES = {"en": "the and ing er on", "de": "sch ung ein ß ö", "fr": "é aux eau ou ç"}


def text(rng, tongue="en", n=30):
    parts = SYLLABLES[tongue].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def test_quality():
    rng = random.Random(1)
    rows = [(text(rng), 1) if i % 3 else (text(rng, n=1) + f" w{i}" * 25 if i % 2 else text(rng).upper() + "!!", 0) for i in range(600)]
    texts, labels = pa.array([t for t, _ in rows]), np.array([y for _, y in rows])
    model = quality.fit(texts[:400], labels[:400])
    assert ((model.scores(texts[400:]).to_numpy() >= 0.5) == labels[400:]).mean() > 0.97
    scores = model.scores(pa.array(ODD)).to_numpy()
    assert np.isfinite(scores).all() and scores[0] == scores[1] == scores[2]
    assert np.allclose(scores, [model.scores(pa.array([t], pa.string()))[0].as_py() for t in ODD])


def test_toxicity():
    rng = random.Random(2)
    rows = []
    for i in range(900):
        words = text(rng, n=rng.randint(5, 80)).split()
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["badword", "vilestuff", "vilesten"]))
        rows.append((" ".join(words), int(i % 4 == 0)))
    texts, labels = pa.array([t for t, _ in rows]), np.array([y for _, y in rows])
    model = toxicity.fit(texts[:600], labels[:600])
    assert ((model.scores(texts[600:]).to_numpy() >= 0.5) == labels[600:]).mean() > 0.97
    scores = model.scores(pa.array(ODD)).to_numpy()
    assert ((0 <= scores) & (scores <= 1)).all() and scores[0] < 0.5
    assert np.allclose(scores, [model.scores(pa.array([t], pa.string()))[0].as_py() for t in ODD])


def test_toxicity_is_learned_from_all_rows(spark):
    """A word that only documents outside the first sample hold is learned too."""
    rng = random.Random(5)
    rows = [(i, f"{text(rng)} {('badword' if i % 4 else 'vilestuff') if i % 2 else 'word'} {text(rng)}", i % 2) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    start = toxicity.fit(pa.array([t for _, t, _ in rows[:40]]), np.array([y for *_, y in rows[:40]]))
    model = toxicity.learn_from_all(start, docs.select("doc_id", "text"), docs.where("doc_id >= 40"))
    again = toxicity.learn_from_all(start, docs.repartition(5).select("doc_id", "text"), docs.where("doc_id >= 40"))
    assert np.array_equal(model.weights(), again.weights()) and not np.array_equal(model.weights(), start.weights())
    long = docs.withColumn("text", F.concat("text", F.lit(" plain" * 10)))
    by_length = toxicity.train(long.select("doc_id", "text"), long, max_chars=10)
    fresh = [(f"{text(rng)} {'badword' if y else 'word'} {text(rng)}", y) for y in (0, 1) * 100]
    for trained in (model, by_length):
        found = trained.scores(pa.array([t for t, _ in fresh])).to_numpy() >= 0.5
        assert (found == [y for _, y in fresh]).mean() > 0.95


def test_language():
    rng = random.Random(3)
    rows = [(text(rng, tongue), tongue) for tongue in SYLLABLES for _ in range(150)]
    rng.shuffle(rows)
    model = language.fit(pa.array([t for t, _ in rows[:300]]), [y for _, y in rows[:300]])
    found = model.predict(pa.array([t for t, _ in rows[300:]])).to_pylist()
    assert np.mean([f["language"] == y for f, (_, y) in zip(found, rows[300:])]) > 0.97
    odd = model.predict(pa.array(ODD)).to_pylist()
    assert [x["language"] == "und" for x in odd] == [True] * 6 + [False, True, False]
    assert all(0 <= x["score"] <= 1 for x in odd)


def test_models_without_rows():
    none = pa.array([], pa.string())
    for module, labels in ((quality, np.zeros(0)), (toxicity, np.zeros(0))):
        assert len(module.fit(none, labels).scores(pa.array(ODD))) == len(ODD)
    assert language.fit(none, []).predict(pa.array(["a"])).to_pylist()[0]["score"] <= 1
    assert secrets.fit(none).spans(pa.array(ODD)).to_pylist() == [[]] * len(ODD)


def test_secrets():
    """The credentials are made up."""
    rng = random.Random(4)
    code = lambda n=18: "".join(rng.choices("0123456789abcdef", k=n))
    rows = [f'{text(rng)} {rng.choice(["password=", "api_key: ", "token = "])}{code()} {text(rng)}' for _ in range(200)]
    model = secrets.fit(pa.array(rows))
    key = code()
    found = model.spans(pa.array([f"é the key {key}, {text(rng, n=60)}", f"PassWord='{key}'", "token: short", "AKIA" + "Q1" * 6, "AKIAQ1",
                                  "secret=token: abcdefghijk", f"é {code(40)}", "the and 2024"])).to_pylist()
    flat = [[(s["kind"], s["start"], s["end"]) for s in x] for x in found]
    assert flat == [[("model", 10, 28)], [("assign", 0, 28)], [], [("access", 0, 16)], [], [], [("hex", 2, 42)], []]


def test_secrets_are_learned_where_they_are_rare(spark):
    """The credentials are made up."""
    rng = random.Random(6)
    code = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    secret = lambda i: f"{text(rng)} {code(40) if i % 2 else 'password=' + code(18)} {text(rng)}"
    rows = [(i, secret(i) if i < 200 else f"{text(rng)}: {text(rng)}") for i in range(20_000)]
    model = secrets.train(spark.createDataFrame(rows, "doc_id long, text string"), rows=200)
    found = model.spans(pa.array([f"the key {code(18)}, {text(rng)}" for _ in range(50)])).to_pylist()
    assert sum([s["kind"] for s in x] == ["model"] for x in found) > len(found) / 2
    assert not any(model.spans(pa.array([t for _, t in rows[200:1200]])).to_pylist())


def test_spans_take_linear_time_and_count_characters():
    """The hashes are made up."""
    model = secrets.fit(pa.array([], pa.string()))
    long = "é " + f"{'0123456789abcdef' * 2} ü " * 100_000
    begin = time.monotonic()
    spans = model.spans(pa.array(["x", long]))[1].as_py()
    assert time.monotonic() - begin < 30
    assert [s["start"] for s in spans] == list(range(2, len(long), 35)) and all(s["end"] - s["start"] == 32 for s in spans)


def test_rare_labels_and_long_texts_in_a_sample(spark):
    rng = random.Random(8)
    rows = [(i, text(rng, "fr" if i % 4000 == 7 else "en"), "fr" if i % 4000 == 7 else "en") for i in range(20_000)]
    rows += [(-i, "x " * 3000, "long") for i in range(1, 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = labelled_sample(docs, docs, "lang", 1000, 5000, least=50)
    labels = sample["label"].to_pylist()
    assert labels.count("fr") == 5 and labels.count("long") == 0 and labels.count("en") >= 999
    assert sample.num_rows <= 1005
    model = language.train(docs, docs, rows=1000, max_chars=5000)
    assert model.predict(pa.array([text(rng, "fr", 60)]))[0].as_py()["language"] == "fr"


def test_labelled_sample(spark):
    docs = spark.createDataFrame([(i, "t" * i if i % 5 else None, i) for i in range(50)], "doc_id long, text string, label long")
    labels = spark.createDataFrame([(i, i % 2 if i % 7 else None) for i in range(60)] * 2, "doc_id long, good int")
    sample = labelled_sample(docs, labels, "good", 20, 30)
    assert sample == labelled_sample(docs.repartition(3), labels, "good", 20, 30)
    assert 0 < sample.num_rows <= 20
    assert all(len(t) <= 30 and len(t) % 2 == y for t, y in zip(sample["text"].to_pylist(), sample["label"].to_pylist()))
