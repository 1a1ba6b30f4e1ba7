"""Joining documents whose sets of word shingles are similar.

Documents with equal sets are one class; only its first document goes on. Short
signatures by several hash functions (min-hashes, in bands) tell which documents
may be similar at all, and the connected ones form a block. Within a block,
signature trees find the links: a node of the tree has the bitmap of all
shingles below it and the range of their sets' sizes. Two trees are walked
together, and a pair of nodes is left as soon as no two documents below can
share enough shingles, or all are connected already. What remains is compared
exactly.

A pair at the least similarity is missed in one of 50,000 cases, since its
signatures differ in every band; more similar pairs practically never.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.llm.components import connected_components
from surveylake.llm.lineage import cut
from surveylake.llm.shingles import mixed, shingle_sets

#: Sets are linked when LINK[1] * shared >= LINK[0] * all, both together.
LINK = (75, 100)
BANDS, ROWS = 40, 5
#: Bits of a document's bitmap.
BITS = 4096
LEAF = 16
#: Shingles that one task compares with each other; larger blocks are split.
SHINGLES_AT_ONCE = 2_000_000

SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"

_FACTORS = (mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mixed(np.arange(1001, BANDS * ROWS + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _bands(shingles: np.ndarray) -> np.ndarray:
    """A hash of the least values in each band."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(BANDS * ROWS, np.uint32(0xFFFFFFFF))
    for at in range(0, len(short), 2048):
        np.minimum(least, ((short[at : at + 2048] ^ _SHIFTS) * _FACTORS).min(axis=0), out=least)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """The size, fingerprint and bands of each document's shingle set (``SIGNATURES``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column(1)):
                a, b = (int(x.sum(dtype=np.uint64).view(np.int64)) for x in (shingles, mixed(shingles)))
                rows.append((len(shingles), a, b, _bands(shingles) if len(shingles) else None))
            n, a, b, bands = zip(*rows, strict=True) if rows else ((),) * 4
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in (n, a, b)), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SIGNATURES)


@dataclass
class _Node:
    """Documents ``first`` to ``last`` of the order by size, what they share room for, and the nodes below."""

    first: int
    last: int
    bits: np.ndarray
    lost: int
    below: tuple[_Node, ...] = ()


class SignatureTrees:
    """Links between shingle sets, by trees over them.

    ``groups`` splits the sets into one tree or two. With two, only links
    between them are looked for.
    """

    def __init__(self, sets: list[np.ndarray], groups: list[int]):
        order = sorted(range(len(sets)), key=lambda i: (groups[i], len(sets[i])))
        self.order = order
        self.sets = [sets[i] for i in order]
        self.sizes = np.array([len(s) for s in self.sets])
        packed = np.zeros((len(sets), BITS), dtype=np.uint8)
        for row, s in zip(packed, self.sets, strict=True):
            row[s % np.uint64(BITS)] = 1
        self.bits = np.packbits(packed, axis=1).view(np.uint64)
        #: Shingles that share their bit with another one of the same set.
        self.lost = self.sizes - np.bitwise_count(self.bits).sum(axis=1)
        self.parent = list(range(len(sets)))
        split = sum(g == groups[order[0]] for g in groups)
        self.roots = [self._node(0, split)] + ([self._node(split, len(sets))] if split < len(sets) else [])

    def _node(self, first: int, last: int) -> _Node:
        below: tuple[_Node, ...] = ()
        if last - first > LEAF:
            middle = (first + last) // 2
            below = (self._node(first, middle), self._node(middle, last))
        return _Node(first, last, np.bitwise_or.reduce(self.bits[first:last]), int(self.lost[first:last].max()), below)

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def _may_link(self, a: _Node, b: _Node) -> bool:
        small_a, large_a = self.sizes[a.first], self.sizes[a.last - 1]
        small_b, large_b = self.sizes[b.first], self.sizes[b.last - 1]
        part, whole = LINK
        if whole * large_a < part * small_b or whole * large_b < part * small_a:
            return False
        # Shared shingles have shared bits, but for those lost in the smaller bitmap.
        most = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.lost, b.lost)
        if (whole + part) * most < part * (small_a + small_b):
            return False
        roots = {self._root(i) for n in (a, b) for i in range(n.first, n.last)} if a.last - a.first <= 4 * LEAF else {0, 1}
        return len(roots) > 1

    def _compare(self, a: _Node, b: _Node) -> None:
        part, whole = LINK
        shared = np.bitwise_count(self.bits[a.first : a.last, None] & self.bits[None, b.first : b.last]).sum(axis=2)
        most = shared + np.minimum(self.lost[a.first : a.last, None], self.lost[None, b.first : b.last])
        both = self.sizes[a.first : a.last, None] + self.sizes[None, b.first : b.last]
        for i, j in np.argwhere((whole + part) * most >= part * both).tolist():
            x, y = a.first + i, b.first + j
            if (a is b and x >= y) or self._root(x) == self._root(y):
                continue
            s, t = self.sets[x], self.sets[y]
            at = np.searchsorted(s, t)
            common = int((s[np.minimum(at, len(s) - 1)] == t).sum())
            if (whole + part) * common >= part * (len(s) + len(t)):
                self.parent[self._root(x)] = self._root(y)

    def connected(self) -> list[int]:
        """For each set, the number of a set that stands for all it is linked with."""
        todo = [(self.roots[0], self.roots[-1])]
        while todo:
            a, b = todo.pop()
            if not self._may_link(a, b):
                continue
            if not a.below and not b.below:
                self._compare(a, b)
            elif a is b:
                todo += [a.below, (a.below[0], a.below[0]), (a.below[1], a.below[1])]
            elif b.below and (not a.below or b.last - b.first >= a.last - a.first):
                todo += [(a, n) for n in b.below]
            else:
                todo += [(n, b) for n in a.below]
        found = [0] * len(self.sets)
        for i, place in enumerate(self.order):
            found[place] = self.order[self._root(i)]
        return found


def _block_links(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` between linked documents, enough to connect all that links connect."""

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], sets], names=["doc_id", "block", "parts", "part", "shingles"])

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        found = SignatureTrees(sets, table.column("part").to_pylist()).connected()
        pairs = [(ids[i], ids[k]) for i, k in enumerate(found) if i != k]
        a, b = zip(*pairs, strict=True) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    sized = docs.select(F.col("doc_id").cast("long"), "text").join(blocks, "doc_id").select("doc_id", "text", "block", "parts", "part")
    sets = sized.mapInArrow(to_sets, "doc_id long, block long, parts int, part int, shingles binary")
    # Every part of a large block meets itself and each other part once.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pairs = sets.withColumn("other", other).withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    return pairs.select("doc_id", "part", "shingles", "block", "low", "high").groupBy("block", "low", "high").applyInArrow(link, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Takes ``doc_id``, which names a document, and ``text``; other columns are
    ignored. ``component_id`` is the smallest ``doc_id`` that links lead to, its
    own included. Null texts and texts without words have no shingles and no
    links. Rows without a ``doc_id`` get a null component.
    """
    known = cut(signatures(docs))
    content = ["n_shingles", "set_a", "set_b"]
    classes = cut(known.where("n_shingles > 0").groupBy(*content).agg(F.min("doc_id").alias("first")))
    bands = known.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    buckets = bands.select("doc_id", F.explode("bands").alias("band"))
    meeting = buckets.groupBy("band").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = connected_components(buckets.join(meeting, "band").select(F.col("doc_id").alias("a"), "b"))
    placed = known.select("doc_id", "n_shingles").join(candidates.withColumnRenamed("node", "doc_id"), "doc_id")
    sizes = placed.groupBy("component").agg(F.ceil(F.sum("n_shingles") / SHINGLES_AT_ONCE).cast("int").alias("parts"))
    blocks = placed.join(sizes, "component").select(
        "doc_id", F.col("component").alias("block"), "parts", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part")
    )
    linked = connected_components(_block_links(docs, cut(blocks)))
    return (
        known.drop("bands")
        .join(classes, content, "left")
        .join(linked.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )
