"""Gapless numbers within groups of any size, in any order or in a given one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.llm.lineage import cut

#: Rows of one group that one sort handles together, on average.
ROWS_PER_BUCKET = 1000


def number_within(df: DataFrame, group: str, order: Sequence[str], rows: int, to: str) -> DataFrame:
    """Adds column ``to``: 0, 1, 2, … within each value of ``group``.

    Rows of a group are spread over buckets by a hash of the ``order`` columns
    and numbered within their bucket; the bucket's first number is the size of
    the buckets before it. No task sees a whole group, however large it is,
    and equal input gives equal numbers. ``rows`` is the number of rows of
    ``df`` and sets the number of buckets. ``group`` may be null; rows equal in
    all ``order`` columns take neighbouring numbers.
    """
    buckets = max(1, rows // ROWS_PER_BUCKET)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets))).withColumn(
        "_group", F.coalesce(F.col(group).cast("string"), F.lit(""))
    )
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        dealt.groupBy("_group", "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_group", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    )
    own = F.row_number().over(Window.partitionBy("_group", "_bucket").orderBy(*order)) - 1
    return (
        dealt.withColumn("_own", own)
        .join(first, ["_group", "_bucket"])
        .withColumn(to, F.col("_first") + F.col("_own"))
        .drop("_group", "_bucket", "_own", "_first")
    )


def ordered_positions(df: DataFrame, group: str, order: Sequence[str], to: str) -> DataFrame:
    """Adds column ``to``: 0, 1, 2, … within each value of ``group``, in the order of ``order``.

    Rows are dealt out by ranges of both, so a large group lies in several
    partitions; a row's number is its place in its partition plus the sizes of
    the group's earlier parts. ``group`` must not be null; null comes first in
    ``order``. ``df`` is read several times, so it should be cheap to read.
    """
    keys = [F.col(c) for c in (group, *order)]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Read back, a row keeps its partition and its place there.
    ranged = cut(ranged.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id()))
    parts = ranged.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return ranged.join(parts, [group, "_part"]).withColumn(to, F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")
