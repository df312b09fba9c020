"""A Merkle manifest of a table: one digest that changes when any row does.

Rows are the leaves of one tree for each group, in the order of their key; every eight nodes
share a parent, up to one root for each group and one root over those.  Node digests hash the
joined hexadecimal digests of their children.

Trees are persistent: a changed leaf makes a new version, which copies the leaf's ancestors
and shares all other nodes with the first version.  Each task holds aligned blocks of
4,096 neighbouring nodes and copies the ancestors inside it.  The roots of the blocks are the nodes
of the next layer, which is spread over tasks in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.samples import fold_of
from tallyline.llm.staging import staged
from tallyline.operators.ordering import join_nulls, numbered
from tallyline.session import new_run_dir
from tallyline.sources.tables import read_table

FANOUT = 8


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: ``-`` for each null, else the value's size in bytes, a colon and the value."""
    fields = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
              for v in values]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def parent(children: str) -> str:
    """Digest of the node above the joined digests of its children."""
    return sha256(children.encode()).hexdigest()


def tree_height(nodes: int) -> int:
    height = 0
    while nodes > 1:
        nodes, height = -(-nodes // FANOUT), height + 1
    return height


def block_levels(nodes: list[str], tree_nodes: int, height: int) -> list[list[str]]:
    """All nodes of a block, level by level, up to ``height`` levels above or to the root of a tree of ``tree_nodes``."""
    levels = [nodes]
    for _ in range(min(height, tree_height(tree_nodes))):
        below = levels[-1]
        levels.append([parent("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """What stands left and right of a node and of each of its ancestors below the block's root."""
    path = []
    for nodes in levels[:-1]:
        first = at - at % FANOUT
        path += ["".join(nodes[first:at]), "".join(nodes[at + 1:first + FANOUT])]
        at //= FANOUT
    return path


def copied_ancestors(node: str, path: list[str]) -> list[str]:
    """A new version of a leaf and of all its ancestors, which share the siblings in ``path``."""
    copies = [node]
    for left, right in zip(path[::2], path[1::2]):
        copies.append(parent(left + copies[-1] + right))
    return copies


def _numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    return numbered(rows, group, order, new_run_dir(rows.sparkSession, "llm/manifest_order"))


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    """Gather ``tree, position, n, digest`` and any other columns into aligned blocks and add each block's root."""
    extra = [c for c in nodes.columns if c not in ("tree", "n")]
    blocks = nodes.groupBy("tree", F.floor(F.col("position") / FANOUT ** height).alias("block")).agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("position", *[c for c in extra if c != "position"]))).alias("nodes"))

    @F.pandas_udf("string")
    def root(digests, n):
        return digests.combine(n, lambda nodes, size: block_levels(list(nodes), size, height)[-1][0])

    return staged(blocks.withColumn("root", root("nodes.digest", "n")), "manifest_blocks")


def _paths(nodes: DataFrame, largest: int, height: int) -> DataFrame:
    """``tree, position, root, path`` for the nodes of a layer whose largest tree has ``largest`` of them."""
    if largest <= 1:
        return nodes.select("tree", "position", F.col("digest").alias("root"), F.array().cast("array<string>").alias("path"))
    blocks = _blocks(nodes, height)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                levels = block_levels([node["digest"] for node in block["nodes"]], block["n"], height)
                yield pa.RecordBatch.from_pylist([
                    {"tree": block["tree"], "position": node["position"], "root": block["top"],
                     "path": siblings(levels, i) + block["path"]} for i, node in enumerate(block["nodes"])], schema)

    kind = nodes.schema["tree"].dataType
    schema = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("root", pa.string()), ("path", pa.list_(pa.string()))])
    return _with_upper_paths(blocks, largest, height).mapInArrow(run, f"tree {kind.simpleString()}, position long, root string, path array<string>")


def _with_upper_paths(blocks: DataFrame, largest: int, height: int) -> DataFrame:
    """Add to each block its tree's root as ``top`` and the siblings above the block as ``path``."""
    upper = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("n") / FANOUT ** height).alias("n"), F.col("root").alias("digest"))
    above = _paths(upper, -(-largest // FANOUT ** height), height).withColumnsRenamed({"position": "block", "root": "top"})
    return join_nulls(blocks, above, ["tree", "block"])


def build_manifest(documents: DataFrame, columns: list[str], group: str, key: str, changed: Column | None = None,
                   height: int = 4) -> DataFrame:
    """Build the trees over ``documents`` and, for each changed row, the version that its change makes.

    ``columns`` are hashed.  A task holds blocks of ``height`` levels.  ``changed`` is the digest of a row after its change, null for rows
    that stay as they are.

    Returns one row for each row: ``key, leaf, subroot`` (its group's root), ``root, path`` (what
    stands left and right of the leaf and each ancestor, up to the root) and ``version``: the
    leaf as it is now and its ancestors, recomputed, up to the root of that version.

    Nulls are values of their own: null keys come first in a group, and null groups form one
    before all others.  Rows that share a key are ordered by digest.  An empty table has no
    trees.  Columns that aren't named here are not read.
    """
    leaves = _numbered(documents.select(
        F.col(group).cast("string").alias("tree"), F.col(key).alias("key"), row_digest(*[F.col(c) for c in columns]).alias("digest"),
        (F.lit(None).cast("string") if changed is None else changed).alias("changed")), ["tree"], ["key", "digest"])
    largest = leaves.agg(F.max("n")).first()[0] or 0
    blocks = staged(_with_upper_paths(_blocks(leaves, height), max(largest, 1), height), "manifest_paths")
    roots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("digest"))
    groups = _numbered(roots, [], ["group"])
    names = groups.select("group", "position")
    over = join_nulls(names, _paths(groups.drop("group"), groups.count(), height).drop("tree"), ["position"]) \
        .select(F.col("group").alias("tree"), F.col("root").alias("over"), F.col("path").alias("last"))
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.select(["n", "top", "path", "over", "last"]).to_pylist()):
                nodes = batch["nodes"][i].values
                leaves, changed = nodes.field("digest").to_pylist(), nodes.field("changed").to_pylist()
                levels, upper = block_levels(leaves, block["n"], height), block["path"] + block["last"]
                paths = [siblings(levels, at) + upper for at in range(len(leaves))]
                versions = [copied_ancestors(new or old, path) for new, old, path in zip(changed, leaves, paths)]
                yield pa.RecordBatch.from_arrays(
                    [nodes.field("key"), pa.array(leaves), pa.array([block["top"]] * len(leaves)), pa.array([block["over"]] * len(leaves)),
                     pa.array(paths, pa.list_(pa.string())), pa.array(versions, pa.list_(pa.string()))],
                    [key, "leaf", "subroot", "root", "path", "version"])

    return join_nulls(blocks, over, ["tree"]).mapInArrow(
        run, f"`{key}` {kind}, leaf string, subroot string, root string, path array<string>, version array<string>")


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a manifest of all documents and check it against a copy in which about every third
    document (by its id's CRC-32) has lost its capital letters A to Z.

    Returns ``doc_id, leaf, subroot, root, proof_sha256`` of the original and ``folded_root,
    verified``: the root that follows from the document in the copy, and whether it is the same.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = row_digest(*[F.col(c) for c in columns[:-1]], F.translate("text", ascii_uppercase, ascii_lowercase))
    manifest = build_manifest(read_table(spark, tables_dir, "documents"), columns, "lang", "doc_id",
                              F.when(fold_of(F.col("doc_id"), 3) == 0, altered))
    folded = F.element_at("version", -1)
    return manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("path", "").cast("binary"), 256).alias("proof_sha256"),
                           folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
