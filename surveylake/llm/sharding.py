"""Dealing records to weighted shards by rendezvous hashing.

Every shard draws a score from the record's key and its own number; the record
goes to the shard with the highest score. A shard's chance is its weight's share
of all weights. When a shard is added, only records that it wins move, and all
of them move into it; when one is removed, only its own records move.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.llm.lineage import cut
from surveylake.llm.numbering import number_within


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a record, from its key and the shards' weights alone.

    A null key is a key like any other. Weights must be above 0.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("at least one shard, and weights above 0, are needed")
    scores = []
    for shard, weight in sorted(weights.items()):
        # 52 bits of the hash as a fraction within (0, 1).
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12).cast("double") + 0.5) / float(1 << 52)
        scores.append(F.struct((F.lit(float(weight)) / -F.log(draw)).alias("score"), F.lit(shard).alias("shard")))
    best = scores[0] if len(scores) == 1 else F.greatest(*scores)
    return best["shard"]


def assign_shards(records: DataFrame, key: str, weights: Mapping[int, float]) -> DataFrame:
    """Adds ``shard`` and ``slot``, the record's place in its shard, gapless from 0.

    The shard follows from the key and the weights; the slot also from which
    other records there are. Records with equal or null keys share a shard and
    take neighbouring slots. ``records`` must not have columns of these names.
    """
    dealt = cut(records.withColumn("shard", rendezvous_shard(F.col(key), weights)))
    return number_within(dealt, "shard", [key], dealt.count(), "slot")
