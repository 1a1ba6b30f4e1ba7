"""Rankings: top-k reports and ranks within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    measure: str,
    label: str = "label",
    k: int = 10,
    highlight: int | None = None,
    rank: str = "rank",
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``label`` ascending.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own k best rows and only those reach the final task, so there is
    no global sort. The rank (1..k) is numbered over those k rows only.
    ``highlight`` adds a boolean column flagging ``rank <= highlight``.
    """
    order = [F.col(measure).desc()] + [F.col(c).asc() for c in (tie_breakers or [label])]
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    if highlight is not None:
        ranked = ranked.withColumn("highlighted", F.col(rank) <= F.lit(highlight))
    return ranked


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    label: str,
    k: int = 10,
    rank: str = "rank",
) -> DataFrame:
    """Within each group, the ``k`` rows with the largest ``measure`` (ties by
    ``label``), numbered 1..k. Meant for aggregated input: one row per label."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), F.col(label).asc())
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= F.lit(k))


def competition_rank(df: DataFrame, group: Sequence[str], measure: str, rank: str = "rank") -> DataFrame:
    """1 + number of rows of the group with a larger ``measure`` (ties share a rank)."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn(rank, F.rank().over(w).cast("int"))

