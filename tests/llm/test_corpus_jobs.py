"""Deduplication, shards, packing and the whole pipeline on small tables; all texts are made up."""

import os
import random
import tracemalloc
from collections import defaultdict
from hashlib import sha256
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyline.llm import packing
from tallyline.llm.exact_dedup import DigestIndex
from tallyline.llm.sharding import balanced_shards, longest_first
from tallyline.llm.staging import staged

SCHEMA = "doc_id long, text string, holder string, row int, length int"
ODD = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "a "), (6, "É"), (7, "a"), (7, "a"), (None, "n"), (8, "b c " * 4000)]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def frame(spark, rows):
    return spark.createDataFrame([(k, t, "x", 1, 2) for k, t in rows], SCHEMA)


def test_digest_index(spark, tmp_path):
    index = DigestIndex(spark, f"{tmp_path}/index", buckets=4)
    first = index.add(frame(spark, ODD)).collect()
    assert len(first) == len(ODD)
    assert sorted(r.doc_id or 0 for r in first if r.kept) == [0, 4, 5, 6, 7, 8]
    assert {(r.doc_id, r.holder, r.group_size) for r in first if r.doc_id in (1, 3, 7)} == {(1, 7, 4), (3, 4, 2), (7, 7, 4)}
    assert all(r.digest == sha256(t.encode()).hexdigest() for r in first for k, t in ODD[4:6] if k == r.doc_id)
    repeated = index.add(frame(spark, ODD)).collect()  # a job that stopped after appending runs again
    assert sorted((r.doc_id or 0, r.kept) for r in repeated) == sorted((r.doc_id or 0, r.kept) for r in first)
    again = DigestIndex(spark, f"{tmp_path}/index", buckets=4).add(frame(spark, [(20, "a"), (21, "new"), (22, "new")])).collect()
    assert {(r.doc_id, r.holder, r.kept) for r in again} == {(20, 7, False), (21, 22, False), (22, 22, True)}
    assert index.rows().count() == 7
    assert index.add(frame(spark, [])).count() == 0


def test_kept_rows_have_all_columns(spark, tmp_path):
    docs = frame(spark, ODD)
    kept = DigestIndex(spark, f"{tmp_path}/index", buckets=4).keep_new(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 5, 6, 7, 8]


def test_shards(spark):
    rng = random.Random(1)
    rows = ODD + [(100 + i, rng.choice("abcdef") * rng.randint(1, 400)) for i in range(1500)]
    got = balanced_shards(frame(spark, rows).repartition(3), 5).collect()
    assert len(got) == len(rows)
    size, slots, home, texts = defaultdict(int), defaultdict(list), {}, dict(rows)
    for r in got:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 8
        assert home.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 0.02 * sum(size.values())
    assert balanced_shards(frame(spark, []), 5).count() == 0
    assert longest_first([(0, 5), (1, 4), (2, 3), (3, 3)], 2) == {0: 0, 1: 1, 2: 1, 3: 0}


def test_packing_round_trip(spark, tokenizer):
    rng = random.Random(2)
    rows = ODD[:7] + ODD[8:] + [(100 + i, "".join(rng.choices("abcé 1'-\n.—ß<|>", k=rng.randint(0, 900)))) for i in range(300)]
    rows += [(500 + i, "".join(rng.choices(["<|endoftext|>", "<|ENDOFTEXT|>", "a", " ", "漢", "<|endof", "text|>"], k=20))) for i in range(100)]
    got = packing.pack(frame(spark, rows).repartition(3), tokenizer, 256, keep_ids=True).collect()
    whole, places = defaultdict(dict), defaultdict(dict)
    for r in got:
        whole[r.doc_id][r.start] = r.ids
        places[r.sequence_id][r.offset] = r.length
        assert len(r.ids) == r.length
    full = Tokenizer.from_file(tokenizer)
    for key, text in rows:
        ids = [x for _, part in sorted(whole[key].items()) for x in part]
        assert ids == full.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts.items()):
            assert offset == at
            at += length
        assert at <= 256
    assert len(places) <= 1.03 * sum(r.length for r in got) / 256 + 1
    assert packing.pack(frame(spark, []), tokenizer).count() == 0


def test_remembered_words_take_little_memory(tokenizer):
    words = ["".join(letters) for letters in islice(product(ascii_lowercase, repeat=4), 60_000)]
    ids = packing.TokenIds(tokenizer)
    list(ids.encode(pa.array(["a"])))  # fills the tables that all texts share
    tracemalloc.start()
    try:
        assert sum(1 for _ in ids.encode(pa.array([" ".join(words)]))) == 1
        assert tracemalloc.get_traced_memory()[0] < 60 * len(words)
    finally:
        tracemalloc.stop()


def test_first_fit_matches_plain_search():
    sizes = np.random.default_rng(3).integers(1, 101, 400)
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    room = []
    for i in np.argsort(-sizes, kind="stable"):
        home = next((b for b, left in enumerate(room) if left >= sizes[i]), len(room))
        room += [100] * (home == len(room))
        assert (bins[i], offsets[i]) == (home, 100 - room[home])
        room[home] -= sizes[i]


def test_pipeline(spark, tmp_path):
    rng = random.Random(4)
    run = lambda n: " ".join("".join(rng.choices(("the", "and", "ing", "er", "on"), k=rng.randint(1, 4))) for _ in range(n))
    bench = [(i, run(30)) for i in range(5)]
    docs = [(i, run(60)) for i in range(200)]
    docs += [(200 + i, docs[i][1]) for i in range(10)]  # exact copies: the larger ids stay
    docs += [(300 + i, docs[20 + i][1] + " end") for i in range(10)]  # near copies: the smaller ids stay
    docs += [(400 + i, f"{run(20)} {bench[i][1]} {run(20)}") for i in range(5)]
    junk = [(500 + i, run(60).upper().replace(" ", "!! ")) for i in range(100)]
    table = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in docs + junk],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(k, int(k < 500)) for k, _ in docs + junk if k % 2], "doc_id long, quality int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert kept == set(range(10, 210))


def test_pipeline_drops_single_rows_of_repeated_and_null_ids(spark, tmp_path):
    rng = random.Random(8)
    a, b, c, d, known = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(5))
    spark.createDataFrame([(1, known)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, a), (5, a + " end"), (5, b), (None, a + " fin"), (None, c), (None, "x " + known), (7, known), (7, d)],
                                 "doc_id long, text string")
    for stage in (corpus_pipeline.distinct_texts, corpus_pipeline.no_near_copies, corpus_pipeline.no_benchmark_text):
        docs = staged(stage(spark, docs, str(tmp_path)), "stage")
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(1, a), (5, b), (None, c), (7, d)}
