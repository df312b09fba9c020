"""Round trips through the entropy coder and through token files; all texts are made up."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyline.llm import entropy, token_files
from tallyline.llm.text_parts import BytePairs, text_parts

SPACED = ["a", "the", " ", "  ", "\n", "\r\n", "\t", " ", " ", "　", "\x1c", "é", "—", "1", "'s", ".", "<|endoftext|>", "日本", "'", "ł", "É", "×", "-", "²", "S"]
BYTE_PAIRS = {}


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 300), min_size=1, max_size=3000), st.integers(1, 40), st.integers(1, 9))
def test_coder_round_trip(ids, lanes, steps):
    ids = np.array(ids)
    saved = entropy.LANES, entropy.SEGMENT_STEPS
    entropy.LANES, entropy.SEGMENT_STEPS = lanes, steps
    try:
        table = entropy.FrequencyTable(np.bincount(ids, minlength=500))
        block = entropy.encode(ids, table)
        assert table.share.sum() == 1 << entropy.SCALE_BITS
        assert (entropy.decode(block, table) == ids).all()
        last = len(block.positions) - 1
        assert (entropy.decode_segment(block, last, table) == ids[last * steps * block.lanes:]).all()
        block.checksums[last] ^= 1
        with pytest.raises(ValueError):
            entropy.decode(block, table)
    finally:
        entropy.LANES, entropy.SEGMENT_STEPS = saved


def test_coded_size_is_near_the_entropy_in_several_segments():
    share = 1 / np.arange(1, 5001)
    ids = np.random.default_rng(1).choice(5000, 600_000, p=share / share.sum())
    counts = np.bincount(ids)
    bits = -(counts[counts > 0] * np.log2(counts[counts > 0] / len(ids))).sum()
    table = entropy.FrequencyTable(counts)
    block = entropy.encode(ids, table)
    assert len(block.positions) > 1 and (entropy.decode(block, table) == ids).all()
    assert (block.words.nbytes + block.states.nbytes) * 8 < 1.05 * bits


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(SPACED), max_size=12).map("".join))
def test_parts_have_the_tokens_of_the_whole_text(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for special in (False, True):
        pairs = BYTE_PAIRS.get(special) or BYTE_PAIRS.setdefault(special, BytePairs(path, special))
        raw = text.encode()
        parts = text_parts(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), pairs.unbroken)
        ids = [i for part in pairs.ids([raw[s:e].decode() for s, e in zip(parts.start, parts.end)]) for i in part]
        assert ids == pairs.tokenizer.encode(text, add_special_tokens=False).ids


def test_files_hold_all_documents_in_order(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    rng = random.Random(6)
    rows = [(None, "null id"), (3, None), (4, ""), (5, "same"), (5, "same"), (5, "other"), (6, "long text " * 3000)]
    rows += [(10 + i, "".join(rng.choices(SPACED, k=rng.randint(0, 90)))) for i in range(200)]
    table = spark.createDataFrame([(k, t, 1, 2) for k, t in rows], "doc_id long, text string, ids int, start int").repartition(5)
    token_files.write_tokens(table, str(tmp_path), tokenizer, 0)
    got = sorted(token_files.read_tokens(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None] + sorted(k for k, _ in rows[1:])
    model, at = Tokenizer.from_file(tokenizer), 0
    want = sorted((k or -1, np.array(model.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()) for k, t in rows)
    assert sorted((r.doc_id or -1, bytes(r.ids)) for r in got) == want
    for r in got:
        assert r.start == at
        at += len(r.ids) // 4
    assert spark.read.parquet(f"{tmp_path}/blocks").count() > 10


def test_empty_table(spark, tokenizer, tmp_path):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path), tokenizer, 0)
    assert token_files.read_tokens(spark, str(tmp_path)).count() == 0
