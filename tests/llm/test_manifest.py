"""The Merkle manifest against trees built in one piece; all documents are made up."""

import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from tallyline.llm import manifest

SCHEMA = "doc_id long, text string, lang string, digest string, position int"
H = lambda nodes: sha256("".join(nodes).encode()).hexdigest()


def leaf(row):
    return H("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3])


def plain_tree(leaves):
    """Root and, for each leaf, all siblings from the lowest level to the highest."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            first = i - i % 8
            proof += nodes[first:i] + nodes[i + 1:first + 8]
        at, nodes = [i // 8 for i in at], [H(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_equals_plain_trees(spark, levels):
    rng = random.Random(levels)
    langs = ["en"] * 300 + ["de"] * 65 + ["é"] * 9 + [None] * 8 + ["xx", "Zz", ""]
    rows = [(i, rng.choice(["", None, "Text é", "a:b", "B" * rng.randint(1, 50)]), lang, "x", 0) for i, lang in enumerate(langs)]
    rows += [(None, "n", "en", "x", 0), (7, "again", "en", "x", 0), (7, "again", "en", "x", 0)]
    rng.shuffle(rows)
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([digest for *_, digest in sorted(groups[g])]) for g in order}
    root, upper = plain_tree([trees[g][0] for g in order])
    want = sorted((digest, trees[g][0], root, H(proof + above)) for g, above in zip(order, upper)
                  for (*_, digest), proof in zip(sorted(groups[g]), trees[g][1]))
    changed = manifest.F.when(manifest.F.col("doc_id") % 3 == 0, manifest.F.lit("f" * 64))
    got = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), ["doc_id", "text", "lang"], "lang", "doc_id", changed, levels).collect()
    assert sorted((r.leaf, r.subroot, r.root, H(r.path)) for r in got) == want
    for r in got:
        altered = r.doc_id is not None and r.doc_id % 3 == 0
        assert r.version[0] == ("f" * 64 if altered else r.leaf)
        assert (r.version[-1] == root) != altered


def test_small_tables(spark):
    build = lambda rows: manifest.build_manifest(spark.createDataFrame(rows, SCHEMA), ["doc_id", "text", "lang"], "lang", "doc_id").collect()
    assert build([]) == []
    only = build([(1, "a", None, "x", 0)])[0]
    assert only.leaf == only.subroot == only.root == leaf((1, "a", None)) and only.path == []


def test_documents_without_capitals_keep_the_root(spark, tmp_path):
    rows = [(i, "web", "en", 3, "Abc" if i % 2 else "abc") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.verified_documents(spark, str(tmp_path)).collect()
    changed = {i for i in range(40) if crc32(str(i).encode()) % 3 == 0 and i % 2}
    assert len(got) == 40 and {r.doc_id for r in got if not r.verified} == changed
    leaves = [H(f"{len(str(v))}:{v}" for v in row) for row in rows]
    root, proofs = plain_tree(leaves)
    assert [(r.leaf, r.root, r.proof_sha256) for r in sorted(got)] == [(x, root, H(p)) for x, p in zip(leaves, proofs)]
