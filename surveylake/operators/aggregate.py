"""Counting, rates and within-group shares.

Every operator aggregates before anything else, so Spark's partial (map-side)
aggregation collapses hot keys inside each task before the shuffle: a key
holding a third of all rows costs one partial row per task, not a third of
the data in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.functions.text import col_ref


def _c(c: Column | str) -> Column:
    return col_ref(c) if isinstance(c, str) else c


def count_by(df: DataFrame, key: Column | str, name: str = "label", count: str = "n") -> DataFrame:
    """Rows per value of ``key`` as ``(name, count)``."""
    return df.groupBy(_c(key).alias(name)).agg(F.count(F.lit(1)).alias(count))


def count_by_pair(
    df: DataFrame,
    k1: Column | str,
    k2: Column | str,
    names: tuple[str, str] = ("grp", "category"),
    count: str = "n",
) -> DataFrame:
    """Rows per pair of keys; either key may be an expression."""
    return df.groupBy(_c(k1).alias(names[0]), _c(k2).alias(names[1])).agg(F.count(F.lit(1)).alias(count))


def conditional_count(
    df: DataFrame,
    keys: Sequence[Column | str],
    condition: Column,
    size: str = "n",
    hits: str = "hits",
) -> DataFrame:
    """Group size and matching rows in one pass; a null condition adds to the size only."""
    return df.groupBy(*[_c(k) for k in keys]).agg(
        F.count(F.lit(1)).alias(size), F.count_if(condition).alias(hits)
    )


def incidence_rate(
    df: DataFrame,
    keys: Sequence[Column | str],
    condition: Column,
    min_size: int = 1,
    min_hits: int = 0,
    size: str = "n",
    hits: str = "hits",
    pct: str = "pct",
) -> DataFrame:
    """Percentage of each group that matches ``condition``.

    Groups with fewer than ``min_size`` rows or fewer than ``min_hits`` hits
    are dropped after aggregation; ``pct`` is the double ``100 * hits / size``.
    """
    agg = conditional_count(df, keys, condition, size, hits)
    agg = agg.where((F.col(size) >= F.lit(min_size)) & (F.col(hits) >= F.lit(min_hits)))
    return agg.withColumn(pct, F.lit(100.0) * F.col(hits).cast("double") / F.col(size).cast("double"))


def share_within(
    df: DataFrame,
    grp: Column | str,
    category: Column | str,
    names: tuple[str, str] = ("grp", "category"),
    weight: Column | None = None,
) -> DataFrame:
    """Dense within-group shares: ``(grp, category, n, pct)``.

    For every group and every category occurring anywhere in ``df`` there is
    one row; ``n`` is 0 where the pair does not occur and
    ``pct = 100 * n / (sum of n in the group)``.

    Plan: one partial+final aggregate to pair counts (small: one row per
    occurring pair), the group totals from those counts, and the category
    list as a scalar subquery over the same counts. Each group row is then
    expanded over the category list and the counts are joined back on
    ``(grp, category)``; nothing is collected to the driver and no row-level
    data is paired. ``weight`` (optional) sums a weight column instead of
    counting rows.
    """
    g, k = names
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.groupBy(_c(grp).alias(g), _c(category).alias(k)).agg(measure.alias("n"))
    # Wrapped in a struct so that a null category is kept by collect_set.
    # A count is never 0 here; asking for it keeps this aggregate equal to the
    # one above, so that Spark computes both once.
    occurring = counts.where("n > 0") if weight is None else counts
    categories = occurring.select(F.sort_array(F.collect_set(F.struct(F.col(k).alias("v")))).alias("c")).scalar()
    grid = (
        counts.groupBy(g)
        .agg(F.sum("n").alias("_total"))
        .select(F.col(g), F.col("_total"), F.explode(categories).alias("_c"))
        .select(F.col(g), F.col("_total"), F.col("_c.v").alias(k))
        .alias("_grid")
    )
    cells = counts.alias("_cells")
    zero = F.lit(0).cast(counts.schema["n"].dataType)
    on = F.col(f"_grid.{g}").eqNullSafe(F.col(f"_cells.{g}")) & F.col(f"_grid.{k}").eqNullSafe(F.col(f"_cells.{k}"))
    n = F.coalesce(F.col("_cells.n"), zero)
    return grid.join(cells, on=on, how="left").select(
        F.col(f"_grid.{g}").alias(g),
        F.col(f"_grid.{k}").alias(k),
        n.alias("n"),
        (F.lit(100.0) * n.cast("double") / F.col("_grid._total").cast("double")).alias("pct"),
    )


def select_categories(
    shares: DataFrame,
    order: Sequence[str],
    category: str = "category",
    position: str = "position",
) -> DataFrame:
    """Keep the listed categories that occur, numbered by their place in ``order``.

    Shares are not renormalised, so the kept ones may total under 100.
    """
    return shares.where(F.col(category).isin(list(order))).withColumn(
        position, F.array_position(F.array(*[F.lit(v) for v in order]), F.col(category)).cast("int")
    )


def crosstab(
    df: DataFrame,
    index: Column | str,
    category: Column | str,
    values: Sequence[str],
    index_name: str = "grp",
    column_names: Sequence[str] | None = None,
) -> DataFrame:
    """Wide counts: one row per index value, one count column per listed
    category (in the order given), absent cells 0.

    Each cell is a conditional count, so the whole pivot is one partial+final
    aggregate and no job runs to discover the category values.
    """
    values = list(values)
    names = list(column_names) if column_names is not None else values
    cat = _c(category)
    return df.groupBy(_c(index).alias(index_name)).agg(
        *[F.count_if(cat == F.lit(v)).alias(n) for v, n in zip(values, names)]
    )
