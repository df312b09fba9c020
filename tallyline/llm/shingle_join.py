"""Jaccard join of documents on word shingles, through R-trees over count vectors.

A document is a set of hashed shingles.  Hashing the shingles into a few groups and counting
each group gives a point; the overlap of two documents is at most the sum of the smaller
coordinate over all groups, and with a node's largest coordinates in place of a point, an
R-tree skips whole branches by the same bound.  Pairs that survive are verified on the full
sets.

Documents meet where they share one of their rarest shingles, as all similar pairs must.
How rare a shingle is comes from counts over all documents in a table of fixed size.  The
counts of a long document are too even to tell it from others, so its set is dealt by hash
into small shares: two similar sets are as similar in at least one share, and meet there.  Within
each meeting place, documents that the bound cannot tell apart form a cluster, and clusters
are joined across places.  Each cluster is searched again with counts of more groups, which
splits it further, and then with the full sets.  A search gives a spanning tree of links,
never all pairs.

No task holds a large group.  A shingle with too many documents makes them one cluster without a
search.  A large cluster is searched in parts that share a few members; these tie together what
is similar in all parts, so only documents outside the largest group found meet other parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.staging import staged
from tallyline.llm.words import gram_starts, mix, ngrams, pieces, split_words
from tallyline.operators.graph import connected_components
from tallyline.sources.tables import read_table

GROUPS = 32  # counted at meeting places
FINE_GROUPS = 256  # counted within clusters
COUNTERS = 1 << 18
SHARE = 64  # shingles at least in each share of a set that is compared in shares
LEAF = 64
FEW = 6  # documents at one meeting place that are compared directly instead of through a tree
BATCH_BYTES = 4_000_000
BLOCK_DOCUMENTS = 4_000
BLOCK_SHINGLES = 1_000_000
VERIFIED_SHINGLES = 200_000  # compared at once with one set
SHARED_MEMBERS = 8  # of a large cluster, searched with each of its parts
SPREAD = 64  # tasks over which a frequent shingle's documents are spread
REMEMBERED = 500_000  # set names in one task


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in rising order, and where each text's begin.

    Words are runs without white space, with A-Z in lower case.  A text of fewer than
    ``size`` words is one shingle; a text without words has none.
    """
    words = split_words(data, offsets, lower=True)
    hashes, n = words.hashes(), len(words.counts)
    at = gram_starts(words.bounds, size)
    values = [ngrams(hashes, size)[at]]
    owners = [np.repeat(np.arange(n), np.diff(np.searchsorted(at, words.bounds)))]
    for short in range(1, size):
        texts = np.flatnonzero(words.counts == short)
        if len(texts):
            values.append(mix(ngrams(hashes, short)[words.bounds[texts]] + np.uint64(short)))
            owners.append(texts)
    value, owner = np.concatenate(values), np.concatenate(owners).astype(np.min_scalar_type(n))
    order = np.argsort(value)
    order = order[np.argsort(owner[order], kind="stable")]
    value, owner = value[order], owner[order]
    keep = np.ones(len(value), bool)
    keep[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[keep], np.searchsorted(owner[keep], np.arange(n + 1))


def set_names(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit name for each set; equal sets have equal names."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)))))[bounds]
    return mix(np.diff(total) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def count_vectors(values: np.ndarray, bounds: np.ndarray, groups: int = GROUPS) -> tuple[np.ndarray, np.ndarray]:
    """Each set's group counts in bytes, rounded up to a multiple of the set's scale."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    counts = np.bincount(owner * groups + (values % np.uint64(groups)).astype(np.int64), minlength=n * groups).reshape(n, groups)
    scale = np.maximum(1, -(-counts.max(1, initial=0) // 255))
    return (-(-counts // scale[:, None])).astype(np.uint8), scale.astype(np.int32)


def level(n: np.ndarray) -> np.ndarray:
    """A set of ``n`` shingles is compared in ``4 ** level`` shares of 64 to 256 shingles on average."""
    return np.searchsorted(SHARE * 4 ** np.arange(1, 12), n, side="right")


def shares(values: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each set's shares: shingles, where each share begins, its set's number and its level.

    Similar sets are compared at the level of the smaller one, so a set is also dealt at the levels of
    all smaller sets that can be similar to it.
    """
    n = np.diff(bounds)
    owner = np.repeat(np.arange(len(n)), n)
    lowest, highest = level(-(-percent * n // 100)), level(n)
    parts = []
    for k in range(int(highest.max(initial=0)) + 1):
        own = np.flatnonzero(((lowest <= k) & (k <= highest))[owner])
        share = (owner[own] << (2 * k)) + (mix(values[own]) & np.uint64(4 ** k - 1)).astype(np.int64)
        order = np.argsort(share, kind="stable")
        share = share[order]
        first = np.flatnonzero(np.diff(share, prepend=-1))
        parts.append((values[own[order]], np.diff(np.append(first, len(share))), share[first] >> (2 * k), np.full(len(first), k)))
    value, count, of, at = (np.concatenate(column) for column in zip(*parts))
    return value, np.concatenate(([0], np.cumsum(count))), of, at


class CountTree:
    """A packed R-tree over count vectors, from which found points can be removed.

    Points are ordered by set size, so a node covers a narrow range of sizes.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.order = np.lexsort((*points.T[:4], sizes))
        self.points, self.sizes, self.percent = points[self.order], sizes[self.order], percent
        self.alive = np.ones(len(points), bool)
        firsts = np.arange(0, len(points), LEAF)
        self.levels = [(np.maximum.reduceat(self.points, firsts), np.minimum.reduceat(self.sizes, firsts),
                        np.maximum.reduceat(self.sizes, firsts))]
        while len(self.levels[-1][0]) > LEAF:
            top, low, high = self.levels[-1]
            firsts = np.arange(0, len(top), LEAF)
            self.levels.append((np.maximum.reduceat(top, firsts), np.minimum.reduceat(low, firsts), np.maximum.reduceat(high, firsts)))

    def _may_link(self, point: np.ndarray, size: int, corners: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether the summed coordinate minima leave room for a similar set of ``low`` to ``high`` shingles."""
        shared = np.minimum(np.minimum(corners, point).sum(1), np.minimum(high, size))
        return shared * (100 + self.percent) >= self.percent * (size + low)

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Points not yet removed that may be similar to a set with this count vector."""
        nodes = np.arange(len(self.levels[-1][0]))
        for top, low, high in reversed(self.levels):
            nodes = nodes[nodes < len(top)]
            nodes = nodes[self._may_link(point, size, top[nodes], low[nodes], high[nodes])]
            nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).reshape(-1)
        nodes = nodes[nodes < len(self.points)]
        nodes = nodes[self.alive[nodes]]
        own = self.sizes[nodes]
        return self.order[nodes[self._may_link(point, size, self.points[nodes], own, own)]]

    def remove(self, found: np.ndarray) -> None:
        if not hasattr(self, "place"):
            self.place = np.argsort(self.order)
        self.alive[self.place[found]] = False


def spanning_links(points: np.ndarray, sizes: np.ndarray, percent: int,
                   verify: Callable[[int, np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every group of similar sets: each set found is searched from once.

    ``verify(i, found)`` keeps those of the found sets that are truly similar to set ``i``;
    without it, the bound alone decides.
    """
    tree = CountTree(points, sizes, percent)
    left, right, open_ = [], [], np.ones(len(points), bool)
    for first in range(len(points)):
        if not open_[first]:
            continue
        open_[first] = False
        tree.remove(np.array([first]))
        queue = [first]
        while queue:
            i = queue.pop()
            found = tree.search(points[i], int(sizes[i]))
            if verify and len(found):
                found = verify(i, found)
            if len(found):
                tree.remove(found)
                open_[found] = False
                queue += found.tolist()
                left.append(np.full(len(found), i))
                right.append(found)
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def _packed(points: np.ndarray) -> pa.Array:
    """Count vectors as binary values of equal length."""
    ends = np.arange(len(points) + 1, dtype=np.int32) * points.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(points), [None, pa.py_buffer(ends), pa.py_buffer(points)])


def _points(packed: pa.ChunkedArray, scale: np.ndarray, groups: int) -> np.ndarray:
    """Count vectors from their packed form."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, groups).astype(np.int32) * scale[:, None]


def _describe(size: int):
    """Each document's set name, size and counts in groups, then the task's shingle counts as one packed row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, seen = ["key", "name", "n", "scale", "point", "counts"], np.zeros(COUNTERS, np.uint32)
        kind = None
        for batch in batches:
            kind = batch.schema[0].type
            for row, data, offsets in pieces(batch.column(1), BATCH_BYTES):
                values, bounds = shingle_sets(data, offsets, size)
                seen += np.bincount((values >> np.uint64(46)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
                n = len(bounds) - 1
                points, scale = count_vectors(values, bounds, FINE_GROUPS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(set_names(values, bounds)), pa.array(np.diff(bounds)),
                     pa.array(scale), _packed(points), pa.nulls(n, pa.binary())], names)
        if seen.any():
            yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                                              pa.nulls(1, pa.int32()), pa.nulls(1, pa.binary()), pa.array([seen.tobytes()])], names)

    return read


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.uint64)
    for batch in batches:
        for packed in batch.column(0):
            total += np.frombuffer(packed.as_py(), np.uint32 if len(packed.as_py()) == 4 * COUNTERS else np.uint64)
    if total.any():
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])


def _rarest(size: int, percent: int, common: np.ndarray):
    """For each document the rarest shingles of each share, one of which any similar document must share.

    Only shares of one level meet: the level is added to the shingle.  Equal sets that follow each other in a task are given once.  ``part`` is 0, or spreads the
    documents of a shingle that is frequent even for the mean of its counter.
    """
    frequent = common > BLOCK_DOCUMENTS + 2 * common.mean()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0), BATCH_BYTES):
                values, bounds = shingle_sets(data, offsets, size)
                if not len(values):
                    continue
                names, fresh = set_names(values, bounds), np.zeros(len(bounds) - 1, bool)
                for i, name in enumerate(names.tolist()):
                    if name not in seen:
                        seen.add(name)
                        fresh[i] = True
                if len(seen) > REMEMBERED:
                    seen.clear()
                values, bounds, of, at = shares(values[np.repeat(fresh, np.diff(bounds))], np.append(0, np.cumsum(np.diff(bounds)[fresh])), percent)
                names = names[fresh][of]
                n = np.diff(bounds)
                owner = np.repeat(np.arange(len(n)), n)
                order = np.argsort(common[(values >> np.uint64(46)).astype(np.int64)], kind="stable")
                order = order[np.argsort(owner[order], kind="stable")]
                needed = n - -(-percent * n // 100) + 1
                chosen = order[np.arange(len(order)) - np.repeat(bounds[:-1], n) < np.repeat(needed, n)]
                points, scale = count_vectors(values, bounds)
                own = owner[chosen]
                part = np.where(frequent[(values[chosen] >> np.uint64(46)).astype(np.int64)], 1 + names[own] % SPREAD, 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((values[chosen] + at[own].astype(np.uint64)).view(np.int64)), pa.array(part.astype(np.int32)), pa.array(names[own]),
                     pa.array(n[own].astype(np.int32)), pa.array(scale[own]), _packed(points[own])],
                    ["shingle", "part", "name", "n", "scale", "point"])

    return read


def _clusters(percent: int):
    """Links between documents that share a rare shingle and that the bound cannot tell apart.

    Where too many share one, all are linked to the shingle itself.
    """

    def joined(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows["name"], rows["shingle"]], ["src", "dst"])

    def settle(table: pa.Table) -> pa.RecordBatch:
        shingle, name, n, scale = (table[c].to_numpy() for c in ("shingle", "name", "n", "scale"))
        fresh = np.ones(len(name), bool)
        fresh[1:] = (shingle[1:] != shingle[:-1]) | (name[1:] != name[:-1])
        fresh = np.flatnonzero(fresh)
        first = np.flatnonzero(np.concatenate(([True], shingle[fresh[1:]] != shingle[fresh[:-1]])))
        counts = np.diff(np.append(first, len(fresh)))
        meets = np.repeat(counts > 1, counts)
        fresh = fresh[meets]
        if not len(fresh):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, ["src", "dst"])
        points = _points(table["point"].take(pa.array(fresh)), scale[fresh], GROUPS)
        name, n, counts = name[fresh], n[fresh].astype(np.int64), counts[counts > 1]
        first = np.cumsum(counts) - counts
        left, right = [], []
        after = np.repeat(first + counts, counts) - np.arange(len(name))
        few = np.repeat(counts <= FEW, counts)
        for step in range(1, FEW):
            a = np.flatnonzero(few & (after > step))
            b = a + step
            shared = np.minimum(np.minimum(points[a], points[b]).sum(1), np.minimum(n[a], n[b]))
            linked = shared * (100 + percent) >= percent * (n[a] + n[b])
            left.append(a[linked])
            right.append(b[linked])
        for low, count in zip(first[counts > FEW].tolist(), counts[counts > FEW].tolist()):
            a, b = spanning_links(points[low:low + count], n[low:low + count], percent)
            left.append(a + low)
            right.append(b + low)
        return pa.RecordBatch.from_arrays([pa.array(name[np.concatenate(left)]), pa.array(name[np.concatenate(right)])], ["src", "dst"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        crowded = None  # a shingle with more documents than are held
        for batch in batches:
            apart = (batch["part"].to_numpy() > 0) | (batch["shingle"].to_numpy() == crowded if crowded is not None else False)
            if apart.any():
                yield joined(batch.filter(pa.array(apart)))
                batch = batch.filter(pa.array(~apart))
            shingle = batch["shingle"].to_numpy()
            if not len(shingle):
                continue
            cut = int(np.searchsorted(shingle, shingle[-1]))  # the last shingle may go on in the next batch
            if held and (cut or held[-1]["shingle"][-1].as_py() != shingle[0]):
                held.append(batch.slice(0, cut))
                yield settle(pa.Table.from_batches(held))
                held = []
            elif cut:
                yield settle(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
            if sum(map(len, held)) > BLOCK_DOCUMENTS:
                crowded = shingle[-1]
                yield from map(joined, held)
                held = []
        if held:
            yield settle(pa.Table.from_batches(held))

    return read


def _refined(percent: int):
    """Links between documents of one block of a cluster that counts of more groups cannot tell apart."""

    def search(block: pa.Table) -> pa.Table:
        name, n = block["name"].to_numpy(), block["n"].to_numpy()
        left, right = spanning_links(_points(block["point"], block["scale"].to_numpy(), FINE_GROUPS), n, percent)
        return pa.table({"src": name[left], "dst": name[right]})

    return search


def _verified(size: int, percent: int):
    """Links between truly similar documents of one block of a cluster."""

    def search(block: pa.Table) -> pa.Table:
        wanted, found = block["name"].to_numpy(), {}
        for row, data, offsets in pieces(block["text"], BATCH_BYTES):
            values, bounds = shingle_sets(data, offsets, size)
            for i, name in enumerate(set_names(values, bounds).tolist()):
                if name == wanted[row + i]:  # else another text under a repeated key
                    found[name] = values[bounds[i]:bounds[i + 1]]
        name = np.array(sorted(found), np.int64)
        sets = [found[x] for x in name.tolist()]
        n = np.array([len(s) for s in sets])
        bounds = np.concatenate(([0], np.cumsum(n)))
        points, scale = count_vectors(np.concatenate(sets), bounds)

        def similar(i: int, found: np.ndarray) -> np.ndarray:
            sizes = n[found]
            shared = []
            for part in np.split(found, np.flatnonzero(np.diff(np.cumsum(sizes) // VERIFIED_SHINGLES)) + 1):
                values = np.concatenate([sets[j] for j in part])
                at = np.minimum(np.searchsorted(sets[i], values), n[i] - 1)
                shared.append(np.add.reduceat(sets[i][at] == values, np.cumsum(n[part]) - n[part], dtype=np.int64))
            shared = np.concatenate(shared)
            return found[100 * shared >= percent * (n[i] + sizes - shared)]

        left, right = spanning_links(points.astype(np.int32) * scale[:, None], n, percent, similar)
        return pa.table({"src": name[left], "dst": name[right]})

    return search


def _members(links: DataFrame) -> DataFrame:
    return connected_components(links).withColumnRenamed("vertex", "name")


def _parted(members: DataFrame) -> DataFrame:
    """Members with the number of bounded ``parts`` their cluster is cut into, and their own ``part``."""
    large = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("parts")).where("parts > 1")
    return members.join(large, "component", "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("part", F.pmod(F.xxhash64("name"), F.col("parts")).cast("int"))


def _cluster_links(members: DataFrame, search: Callable[[DataFrame], DataFrame], label: str) -> DataFrame:
    """Links that connect every group of similar members of each cluster.

    ``search`` finds the links within each block ``component, low, high``.  The parts of a large
    cluster are searched first, each with the same few shared members.  Members of the largest
    group are then connected already; all others are compared with every other part.
    """
    columns = [c for c in members.columns if c != "component"]
    parted = _parted(members)
    large = parted.where("parts > 1")
    everywhere = large.groupBy("component", F.pmod(F.hash("name"), F.lit(SHARED_MEMBERS))) \
        .agg(F.min_by(F.struct(*columns, "part", "parts"), "name").alias("m")).select("component", "m.*")
    others = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part"))
    blocks = parted.drop("parts").unionByName(everywhere.withColumn("part", F.explode(others)).drop("parts"))
    links = search(blocks.withColumns({"low": F.col("part"), "high": F.col("part")}).drop("part"))
    if large.isEmpty():
        return links

    links = staged(links, f"{label}_in_parts")
    groups = _members(links.join(large.select(F.col("name").alias("src")), "src", "left_semi")).withColumnRenamed("component", "group")
    placed = staged(large.join(groups, "name", "left").withColumn("group", F.coalesce("group", "name")), f"{label}_placed")
    largest = placed.groupBy("component", "group").count().groupBy("component").agg(F.max_by("group", "count").alias("largest"))
    placed = placed.join(largest, "component").withColumnsRenamed({"parts": "all_parts", "part": "all_part"})
    rest = _parted(placed.where("group != largest"))
    # Blocks of two parts: the rest's among themselves, and each of them with each part of the largest group.
    with_rest = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(
        F.least(p, "part").alias("low"), F.greatest(p, "part").alias("high")))
    with_largest = F.transform(F.sequence(F.lit(0), F.col("all_parts") - 1), lambda p: F.struct(
        F.col("part").alias("low"), (-1 - p).alias("high")))
    left = rest.withColumn("block", F.explode(F.concat(with_rest, with_largest))).select("component", *columns, "block.*")
    right = placed.where("group = largest").join(rest.groupBy("component").agg(F.max("parts").alias("parts")), "component") \
        .withColumns({"low": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "high": -1 - F.col("all_part")})
    return links.unionByName(search(left.unionByName(right.select("component", *columns, "low", "high"))))


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Group documents linked by shingle sets whose Jaccard similarity is at least ``percent`` / 100.

    Returns ``key, n_shingles, component`` for every row: the size of its set, and the
    smallest key that links lead to, its own included.  Null texts and texts without words
    have no shingles and no links.  Equal sets are compared once.  A row with a null key is
    linked to equal sets only.
    """
    kind = documents.schema[key].dataType.simpleString()
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described = staged(texts.mapInArrow(_describe(size), f"key {kind}, name long, n long, scale int, point binary, counts binary"), "shingle_sets")
    counted = described.where(F.col("counts").isNotNull()).select("counts")
    for parts in (16, 1):
        counted = counted.repartition(parts).mapInArrow(_add_counts, "counts binary")
    counted = counted.collect()
    common = np.frombuffer(counted[0][0], np.uint64) if counted else np.zeros(COUNTERS, np.uint64)
    sets = described.where(F.col("counts").isNull())

    meetings = texts.select("text").mapInArrow(
        _rarest(size, percent, common), "shingle long, part int, name long, n int, scale int, point binary")
    links = meetings.repartition("shingle", "part").sortWithinPartitions("shingle", "name") \
        .mapInArrow(_clusters(percent), "src long, dst long")
    block = ["component", "low", "high"]
    one_of_each = sets.groupBy("name").agg(F.min("key").alias("key"), F.first(F.struct("n", "scale", "point")).alias("set"))
    members = staged(_members(links).join(one_of_each, "name").select("name", "component", "key", "set.*"), "clusters")
    links = _cluster_links(members, lambda rows: rows.groupBy(*block).applyInArrow(_refined(percent), "src long, dst long"), "refined")
    members = staged(members.select("name", "key", "n").join(_members(links), "name"), "refined_clusters")
    links = _cluster_links(members, lambda rows: rows.drop("n").hint("merge").join(texts, "key").groupBy(*block)
                           .applyInArrow(_verified(size, percent), "src long, dst long"), "verified")
    groups = _members(links).withColumnRenamed("component", "group")

    grouped = staged(sets.select("key", "name", "n").join(groups, "name", "left").withColumn("group", F.coalesce("group", "name")), "linked_sets")
    least = grouped.where("n > 0").groupBy("group").agg(F.min("key").alias("component"))
    return grouped.join(least, "group", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("key")).alias("component"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link documents that share 90 in 100 of their three-word shingles.

    Returns ``doc_id, n_shingles, component_id`` for every document.
    """
    return similar_documents(read_table(spark, tables_dir, "documents"), 3, 90) \
        .withColumnRenamed("component", "component_id")
