"""Alignment of two tokenizers against a plain pass over all pairs of tokens; all texts are made up."""

import os
import random
from base64 import b64decode
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyline.llm import alignment

FILES = ["byte_bpe_50k.json", "piece_bpe_32k.model"]
ODD = [None, "", " ", "  ", "\n", "a\r\nb", "it's  \n\t x", "naïve  café", "a▁b", "<s> </s> <|endoftext|> <0x41>",
       "日本語 テスト 😀", "x" * 3000, "the " * 700, "the the", "the the", "a   b", " ", "#include {\r\n"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]


def spans(tokens):
    at = 0
    for i, raw in tokens:
        yield i, at, at + len(raw)
        at += len(raw)


def plain_alignment(rows, paths):
    """Links of each text by comparing every token with every other one."""
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    with open(paths[0].replace(".json", ".tiktoken"), "rb") as ranks:
        a_bytes = {int(i): b64decode(token) for token, i in map(bytes.split, ranks)}
    links, groups = {}, {}
    for key, text in rows:
        first = second = []
        if text:
            first = [(i, a_bytes[i]) for i in a.encode(f" {text}").ids]
            second = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                      for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text))]
            if not b"".join(t for _, t in first) == b"".join(t for _, t in second) == f" {text}".encode():
                first = second = []
        first, second = list(spans(first)), list(spans(second))
        links[key] = [(i, j) for i, s, e in first for j, t, f in second if s < f and t < e]
        parts, low = [], 0
        for cut in sorted({e for *_, e in first} & {e for *_, e in second}):
            parts.append("|".join(",".join(str(i) for i, s, e in tokens if low <= s and e <= cut) for tokens in (first, second)))
            low = cut
        groups[key] = (len(first), len(second), parts)
    counts = Counter(link for each in links.values() for link in each)
    most = defaultdict(int)
    for (_, b_id), n in counts.items():
        most[b_id] = max(most[b_id], n)
    return {(key, n_a, n_b, len(parts), len(links[key]), sum(counts[x] == most[x[1]] for x in links[key]),
             sum(counts[x] for x in links[key]), sha256(";".join(parts).encode()).hexdigest() if parts else "")
            for key, (n_a, n_b, parts) in groups.items()}


@pytest.mark.parametrize("share", [alignment.FREQUENT_SHARE, 0.01])
def test_equals_plain_alignment(spark, paths, monkeypatch, share):
    monkeypatch.setattr(alignment, "FREQUENT_SHARE", share)
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices(["the", " the", " ", "\n", "ing", "é", "ß", "1", "23", ".", "Über", "\t", "x", "'s"], k=rng.randint(1, 60)))
                   for _ in range(200)]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(k, t, 1, 2, 3) for k, t in rows], "doc_id long, text string, pair int, links int, row int")
    got = alignment.align(frame.repartition(3), *paths).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == plain_alignment(rows, paths)


def test_empty_tables_and_repeated_rows(spark, paths):
    schema = "doc_id long, text string"
    assert alignment.align(spark.createDataFrame([], schema), *paths).count() == 0
    assert [r.n_a for r in alignment.align(spark.createDataFrame([(1, None)], schema), *paths).collect()] == [0]
    got = alignment.align(spark.createDataFrame([(None, "one two")] * 3, schema), *paths).collect()
    assert [(r.doc_id, r.n_links, r.n_best, r.count_sum) for r in got] == [(None, 2, 2, 6)] * 3
