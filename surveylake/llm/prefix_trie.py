"""The prefixes that conversations share, as a trie with the counts of every node.

Conversations are dealt out by ranges of their turns, so those with a common
beginning lie next to each other. A shard puts them into a matrix, one row each
and one column per turn, padded with zeros, and sorts its rows. A node starts
where a row differs from the one before in any column so far, which gives the
nodes of every depth and their sums without a loop over rows.

Only the first and the last conversation of a shard can share a node with
another shard. Their nodes stay open: one pass over the shards' edges, a few rows
each, joins what belongs together and adds what lies below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.llm.lineage import cut

#: Cells of a shard's matrix, on average. Long conversations make wide matrices, and so more shards.
CELLS = 4_000_000

#: Nodes of a shard. Open ones have a ``side``: 0 for the first conversation's, 1 for the last one's others.
#: ``up`` is the side of an open parent, ``size`` the length of the node's last text.
_NODES = pa.schema(
    [
        ("shard", pa.int32()), ("side", pa.int32()), ("depth", pa.int64()), ("key", pa.string()), ("size", pa.int64()),
        ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("up", pa.int32()), ("n_convs", pa.int64()),
        ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.list_(pa.int64())),
    ]
)
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_keys(turns: DataFrame) -> DataFrame:
    """``turns`` with ``key`` and ``size`` in place of ``role`` and ``text``.

    The key is a digest of both, so that long texts don't travel; the size is the
    text's length. Null counts as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return turns.withColumns({"key": key, "size": F.char_length(text).cast("long")}).drop("role", "text")


def _shard_nodes(shard: int, conv: np.ndarray, turns: pa.ListArray, sizes: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """All nodes of the conversations ``conv``, from the deepest up."""
    lengths = np.asarray(pc.list_value_length(turns), dtype=np.int64)
    keys = turns.flatten().dictionary_encode()
    order = np.asarray(pc.array_sort_indices(keys.dictionary))
    rank = np.empty(len(order) + 1, dtype=np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    n, width = len(conv), int(lengths.max())
    cells = np.arange(width) < lengths[:, None]
    ids, size = np.zeros((n, width), dtype=np.int32), np.zeros((n, width), dtype=np.int32)
    ids[cells], size[cells] = rank[np.asarray(keys.indices)], np.asarray(sizes.flatten())
    names = keys.dictionary.take(pa.array(order))

    by = np.lexsort((conv, *ids.T[::-1]))
    conv, lengths, ids, size = conv[by], lengths[by], ids[by], size[by]
    differs = np.ones((n, width + 1), dtype=bool)
    differs[1:, 0] = False
    differs[1:, 1:] = ids[1:] != ids[:-1]
    starts_node = np.logical_or.accumulate(differs, axis=1)

    # What the closed nodes one level down add to their parents, at the rows where they start.
    below = {name: np.zeros(n, dtype=np.int64) for name in _COUNTS[1:]}
    waiting = None
    for depth in range(width, -1, -1):
        at = np.flatnonzero(starts_node[:, depth])
        sums = {name: np.add.reduceat(values, at) for name, values in below.items()}
        members, least = np.diff(np.append(at, n)), np.minimum.reduceat(conv, at)
        side = np.full(len(at), -1)
        side[-1], side[0] = 1, 0
        if waiting is not None:
            rows, their = waiting
            parent = np.searchsorted(at, their, side="right") - 1
            up = side[parent]
            rows["parent_conv_id"] = pa.array(least[parent], mask=up >= 0)
            rows["up"] = pa.array(up, type=pa.int32(), mask=up < 0)
            yield pa.RecordBatch.from_arrays([rows[f.name].cast(f.type) for f in _NODES], schema=_NODES)
        # A conversation that is shorter has no node here.
        real = lengths[at] >= depth
        own_size = size[at, depth - 1].astype(np.int64) if depth else np.zeros(len(at), dtype=np.int64)
        closed = side < 0
        sums["n_leaves"] = np.where(closed & (sums["n_children"] == 0), 1, sums["n_leaves"])
        sums["saved_tokens"] = sums["saved_tokens"] + np.where(closed, (members - 1) * own_size, 0)
        for name in below:
            below[name] = np.zeros(n, dtype=np.int64)
            below[name][at[real & closed]] = 1 if name == "n_children" else sums[name][real & closed]
        ending = lengths == depth
        offsets = np.append(0, np.cumsum(np.add.reduceat(ending, at, dtype=np.int32)[real])).astype(np.int32)
        key = names.take(pa.array(ids[at[real], depth - 1] - 1)) if depth else pa.array([""] * int(real.sum()))
        waiting = {
            "shard": pa.array(np.full(real.sum(), shard)),
            "side": pa.array(side[real], mask=closed[real]),
            "depth": pa.array(np.full(real.sum(), depth)),
            "key": key,
            "size": pa.array(own_size[real]),
            "conv_id": pa.array(least[real]),
            "n_convs": pa.array(members[real]),
            **{name: pa.array(values[real]) for name, values in sums.items()},
            "ends": pa.ListArray.from_arrays(pa.array(offsets), pa.array(conv[ending])),
        }, at[real]
    rows, _ = waiting
    rows["parent_conv_id"] = rows["up"] = pa.nulls(1)
    yield pa.RecordBatch.from_arrays([rows[f.name].cast(f.type) for f in _NODES], schema=_NODES)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [b for b in batches if b.num_rows]
    if rows:
        whole = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        yield from _shard_nodes(whole["shard"][0].as_py(), np.asarray(whole["conv_id"]), whole["keys"], whole["sizes"])


_JOINED = "node long, parent long, shard int, side int, depth long, conv_id long, " + ", ".join(f"{c} long" for c in _COUNTS)


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Goes over the open nodes of all shards in order. Returns a row for each, with the number of
    the node it is part of, and a row for each whole node."""
    path: list[dict] = []
    made, out = 0, []

    def close(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
            node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
            if path:
                for name, amount in (("n_children", 1), ("n_leaves", node["n_leaves"]), ("saved_tokens", node["saved_tokens"])):
                    path[-1][name] += amount
            out.append({**node, "parent": path[-1]["node"] if path else None, "shard": None, "side": None})

    schema = pa.schema([(c.split()[0], pa.int32() if c.endswith(" int") else pa.int64()) for c in _JOINED.split(", ")])
    for batch in batches:
        for row in batch.to_pylist():
            depth = row["depth"]
            if row["side"] == 0 and depth < len(path) and path[depth]["key"] == row["key"]:
                node = path[depth]
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for name in _COUNTS:
                    node[name] += row[name]
            else:
                close(depth)
                path.append(dict(row, node=made))
                made += 1
            out.append({"node": path[depth]["node"], "shard": row["shard"], "side": row["side"], "depth": depth})
        yield pa.RecordBatch.from_pylist(out, schema)
        out.clear()
    close(0)
    yield pa.RecordBatch.from_pylist(out, schema)


def prefix_trie(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each.

    ``turns`` has ``conv_id``, ``position``, ``key`` and ``size`` (see
    ``turn_keys``); other columns are ignored. A conversation's turns follow each
    other by position, then key; a row without position only says that the
    conversation exists, and one without turns belongs to the root alone.

    A node is a beginning of one or more conversations, its members, and is named
    by ``depth``, its number of turns, and ``conv_id``, its smallest member. It has
    its parent's smallest member in ``parent_conv_id`` (null for the root), counts
    of members, children and childless nodes below or at it, and ``saved_tokens``:
    the size of all texts below or at it that need not be kept once more.

    The second table has ``conv_id``, ``depth``, ``part`` and ``ends``, the members
    that go no further, in ascending order within and across parts. Without
    conversations both are empty.
    """
    turn = F.when(F.col("position").isNotNull(), F.struct("position", "key", "size"))
    conversations = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    conversations = cut(conversations.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.size").alias("sizes")))
    n, width = conversations.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("keys")), F.lit(0))).first()
    ranged = conversations.repartitionByRange(1 + n * (width + 1) // CELLS, "keys", "conv_id")
    ranged = ranged.select(F.spark_partition_id().alias("shard"), "conv_id", "keys", "sizes")
    columns = ", ".join(f"{f.name} {'int' if f.type == pa.int32() else 'string' if f.type == pa.string() else 'long'}" for f in _NODES if f.name != "ends")
    nodes = cut(ranged.mapInArrow(_shards, columns + ", ends array<long>"))

    edges = nodes.where("side is not null").drop("ends", "parent_conv_id", "up")
    joined = cut(edges.repartition(1).sortWithinPartitions("shard", "side", "depth").mapInArrow(_join_edges, _JOINED))
    whole = joined.where("shard is null")
    parts = joined.where("shard is not null").select("node", "shard", "side", "depth")
    of_part = parts.join(whole.select("node", "conv_id"), "node").select("shard", "side", "depth", F.col("conv_id").alias("whole_id"))

    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS]
    parents = of_part.select("shard", F.col("side").alias("up"), (F.col("depth") + 1).alias("depth"), "whole_id")
    closed = nodes.where("side is null").join(parents, ["shard", "up", "depth"], "left")
    closed = closed.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "whole_id")).select(columns)
    upper = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    opened = whole.join(upper, "parent", "left").select(columns)

    ends = nodes.where(F.size("ends") > 0).join(of_part, ["shard", "side", "depth"], "left")
    ends = ends.select(F.coalesce("whole_id", "conv_id").alias("conv_id"), "depth", F.col("shard").alias("part"), "ends")
    return closed.union(opened), ends


def listed_digests(ends: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and ``ends_sha256``, the digest of a node's endings as comma-joined numbers.

    A node's parts pass through one after another, so none has to fit into a row or a task's memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv_id, depth, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (conv_id, depth) == node:
                    state.update(b"," + text.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv_id, depth), hashlib.sha256(text.encode())
            yield as_batch(done)
        yield as_batch([(*node, state.hexdigest())] if node else [])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["conv_id", "depth", "ends_sha256"]
        )

    dealt = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    listed = dealt.select("conv_id", "depth", F.array_join(F.col("ends").cast("array<string>"), ",").alias("ends"))
    return listed.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")
