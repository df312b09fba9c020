"""Links between similar texts against a brute-force comparison of all pairs; texts are made up."""

import random
import re

import pytest

from tallyline.llm import shingle_join


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def brute(rows, size, percent):
    sets = {k: shingles(t, size) for k, t in rows}
    component = {k: k for k in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            changed |= component[a] != component[b]
            component[a] = component[b] = least
    return sorted((k, len(s), component[k]) for k, s in sets.items())


def near_copies(rng, text, n, most):
    out = []
    for _ in range(n):
        words = text.split()
        for _ in range(rng.randint(0, most)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeABCé", k=rng.randint(1, 5)))
    texts = [" ".join(word() for _ in range(rng.choice((1, 2, 3, 8, 12, 60, 150)))) for _ in range(60)]
    for base, n, most in ((texts[0] + " " + " ".join(word() for _ in range(140)), 90, 12), (" ".join(word() for _ in range(40)), 30, 2)):
        texts += near_copies(rng, base, n, most)
    texts += texts[70:75] * 4 + ["", None, " \n", "one two", "ONE  two", "one two three", "x " * 3000, "x " * 90]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size,percent,block", [(3, 90, 4000), (5, 80, 20)])
def test_matches_all_pairs(spark, rows, size, percent, block, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCUMENTS", block)
    frame = spark.createDataFrame([(k, t, k) for k, t in rows], "doc_id long, text string, name long").repartition(4)
    got = sorted(tuple(r) for r in shingle_join.similar_documents(frame, size, percent).collect())
    assert got == brute(rows, size, percent)


def test_empty_and_repeated_rows(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.similar_documents(frame).count() == 0
    frame = spark.createDataFrame([(4, "a b c d e f"), (4, "a b c d e f"), (4, "z"), (None, "a b c d e f"), (5, "A b c d e f")],
                                  "doc_id long, text string")
    assert {r[2] for r in shingle_join.similar_documents(frame).where("n_shingles = 2").collect()} == {4}


def test_long_texts(spark, monkeypatch):
    """Long texts that share only a passage are never compared as a whole; similar ones are linked whatever their sizes."""
    rng = random.Random(8)
    text = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    passage, compared = text(40), []
    unlike = [f"{text(3000)} {passage} {text(3000)}" for _ in range(12)]
    similar = [copy for n in (250, 1020, 1260) for base in [text(n)] for copy in (base, f"{base} {text(n // 6)}")]
    search = shingle_join._cluster_links

    def recorded(members, *rest):
        compared.append({r.key for r in members.select("key").collect()})
        return search(members, *rest)

    monkeypatch.setattr(shingle_join, "_cluster_links", recorded)
    rows = list(enumerate(similar + unlike))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in shingle_join.similar_documents(frame).collect()) == brute(rows, 5, 80)
    assert compared[0] == set(range(len(similar)))
