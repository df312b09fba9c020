"""Benchmark windows in documents against a brute-force search; all texts are made up."""

import random
import re

import pytest

from tallyline.llm import decontamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, window):
    out = []
    for k, t in docs:
        w, hit, held = words(t), set(), set()
        for item, text in items:
            own = words(text)
            size = min(window, len(own))
            runs = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(w) - size + 1):
                if own and item is not None and tuple(w[i:i + size]) in runs:
                    hit.update(range(i, i + size))
                    held.add(str(item))
        out.append((k, len(w), len(hit), sorted(held)))
    return sorted(out, key=str)


@pytest.mark.parametrize("limit", [200_000, 40])
def test_matches_brute_force(spark, limit, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", limit)
    rng = random.Random(8)
    word = lambda: rng.choice(["the", "of", "a", "É", "é", "K2", "x1"]) if rng.random() < 0.5 else "w%d" % rng.randrange(40)
    run = lambda n: " ".join(word() for _ in range(n))
    items = [(i, run(rng.choice((3, 9, 10, 11, 25)))) for i in range(20)] + [(50, None), (51, "..."), (None, run(12)), (20, "a the of")]
    items += [items[3], (77, items[3][1])]
    docs = []
    for k in range(60):
        parts = [run(rng.randint(0, 30))]
        if k % 3 == 0:
            own = rng.choice(items)[1] or ""
            parts += [", ".join(own.upper().split()[:rng.randint(5, 25)]) + "!", run(4)]
        docs.append((k, " ".join(parts)))
    docs += [(100, None), (101, ""), (102, "?!"), (103, " -lead " + items[2][1]), (104, "the " * 3000), (3, docs[3][1]), (None, items[4][1])]
    docs += [(105, items[2][1] + "."), (106, items[2][1])]
    frame = spark.createDataFrame([(k, t, "x", 1) for k, t in docs], "doc_id long, text string, items string, row long")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((tuple(r) for r in decontamination.find_benchmark(frame.repartition(3), bench).collect()), key=str)
    assert got == brute(docs, items, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert decontamination.find_benchmark(none, bench).count() == 0
    assert [tuple(r) for r in decontamination.find_benchmark(some, bench).collect()] == [(1, 2, 0, [])]
