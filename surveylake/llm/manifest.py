"""A Merkle tree over a dataset: one root that every record can be checked against.

Records are the leaves, in order within their group. Eight neighbours at a time
are hashed into a node of the next level, until one is left per group; the
groups' nodes are joined the same way into the root.

Only every third level is kept. What lies between is computed again from the
kept nodes below whenever it is needed: for the level above, and for proofs.
Nodes are handled in subtrees of at most 512, so no task ever holds a level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.llm.lineage import cut
from surveylake.llm.numbering import ordered_positions

#: Nodes hashed into one, and levels from one kept level to the next.
RUN, STEP = 8, 3
SUBTREE = RUN**STEP

#: The siblings of one level, left and right of the path, each as joined digests.
PROOF = "array<struct<left: string, right: string>>"


def record_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 (lower-case hex) of a record's values: ``-`` for null, else bytes of UTF-8, ``:``, value."""
    parts = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _hashed(nodes: Column) -> Column:
    """The next level: every run of eight becomes its digest."""
    return F.transform(
        F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int")),
        lambda i: F.sha2(_joined(F.slice(nodes, i * RUN + 1, F.lit(RUN))).cast("binary"), 256),
    )


def _siblings(nodes: Column, i: Column) -> Column:
    first = (F.floor(i / RUN) * RUN).cast("int")
    return F.struct(
        _joined(F.slice(nodes, first + 1, (i - first).cast("int"))).alias("left"),
        _joined(F.slice(nodes, (i + 2).cast("int"), (first + RUN - i - 1).cast("int"))).alias("right"),
    )


def _subtrees(nodes: DataFrame, level: int) -> DataFrame:
    """One row per subtree of ``nodes``: its nodes in order and the levels above them that it regenerates.

    A group's tree ends where one node is left, so its last subtree has fewer levels.
    """
    rows = nodes.groupBy("group", "levels", F.floor(F.col("at") / SUBTREE).alias("above")).agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", "carried"))).alias("own")
    )
    rows = rows.withColumn("level_0", F.col("own.digest"))
    for i in range(STEP):
        below = F.col(f"level_{i}")
        rows = rows.withColumn(f"level_{i + 1}", F.when(F.col("levels") > level + i, _hashed(below)).otherwise(below))
    return rows


def _kept_levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees that are kept, from the leaves to the last nodes.

    ``leaves`` have ``group``, ``at`` (0, 1, … within the group), ``levels``,
    ``digest`` and ``carried``.
    """
    kept = [leaves]
    for level in range(0, leaves.agg(F.coalesce(F.max("levels"), F.lit(0))).first()[0], STEP):
        last = F.col(f"level_{STEP}")[0].alias("digest")
        above = _subtrees(kept[-1], level).select("group", "levels", F.col("above").alias("at"), last, F.lit(None).alias("carried"))
        kept.append(cut(above))
    return kept


def _proved(kept: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``proof``: their siblings up to the group's last node, then the proof that ``tops`` has for it.

    Goes down from the last nodes. Digests are dealt out by subtree; the far
    longer proofs are written out after that and stay in their task.
    """
    proved = kept[-1].join(tops, "group")
    for at in range(len(kept) - 2, -1, -1):
        level = STEP * at
        upper = proved.select("group", F.col("at").alias("above"), F.col("proof").alias("rest"), "subroot", "root")
        rows = _subtrees(kept[at], level).join(upper, ["group", "above"]).select("*", F.posexplode("own").alias("i", "node"))
        proof = F.array().cast(PROOF)
        for k in range(STEP):
            siblings = F.array(_siblings(F.col(f"level_{k}"), F.floor(F.col("i") / RUN**k)))
            proof = F.concat(proof, F.when(F.col("levels") > level + k, siblings).otherwise(F.array().cast(PROOF)))
        proved = rows.select("group", "node.*", F.concat(proof, "rest").alias("proof"), "subroot", "root")
    return proved


def _levels(nodes: Column) -> Column:
    """Levels above ``nodes`` leaves until one node is left: the digits of the last one's number to base eight."""
    return F.when(nodes > 1, F.length(F.conv((nodes - 1).cast("string"), 10, RUN))).otherwise(0)


def prove_records(records: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """Every record with its group's digest, the root and its proof.

    ``digest`` names the column with the records' digests (see ``record_digest``),
    ``group`` a text column and ``order`` the column that orders a group's
    records; nulls of both come first. Groups are ordered by the bytes of UTF-8.
    Adds ``subroot``, ``root`` and ``proof`` (see ``fold_proof``) to the columns of
    ``records``, which must have other names. Records equal in order follow by
    digest, repeated ones keep a leaf each; no records give no rows.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    leaves = records.select(
        # Starts with nothing only for null, which sorts it first and lets it be joined.
        F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("group"),
        F.col(order).alias("order"),
        F.col(digest).alias("digest"),
        carried.alias("carried"),
    )
    placed = ordered_positions(cut(leaves), "group", ["order", "digest"], "at")
    sizes = placed.groupBy("group").agg((F.max("at") + 1).alias("n"))
    kept = _kept_levels(cut(placed.join(sizes, "group").select("group", "at", _levels(F.col("n")).alias("levels"), "digest", "carried")))
    # The groups' last nodes are the leaves of one more tree.
    of_group = F.struct("group", F.col("digest").alias("subroot")).alias("carried")
    tops = ordered_positions(cut(kept[-1].select(F.lit("").alias("all"), "digest", of_group)), "all", ["carried"], "at")
    levels = _levels(F.lit(tops.count())).alias("levels")
    above = _kept_levels(tops.select(F.lit("").alias("group"), "at", levels, "digest", "carried"))
    root = above[-1].select("group", F.array().cast(PROOF).alias("proof"), F.lit(None).alias("subroot"), F.col("digest").alias("root"))
    over = _proved(above, root).select("carried.*", "proof", "root")
    return _proved(kept, over).select("carried.*", "subroot", "root", "proof")


def fold_proof(digest: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a record's digest and its proof lead to; another than the manifest's if either was changed."""
    return F.aggregate(
        proof, F.col(digest) if isinstance(digest, str) else digest,
        lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]).cast("binary"), 256),
    )


def proof_digests(proof: Column | str = "proof") -> Column:
    """All siblings of a proof as one text, from the leaf's level to the root's, left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")
