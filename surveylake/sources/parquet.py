"""Parquet sinks and scans for cleaned, unified and report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from surveylake.operators.schema import UNIFIED_SCHEMA


def parquet_sink(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table with its stored schema, or with ``schema`` when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def partitioned_sink(
    df: DataFrame,
    path: str,
    partition_col: str = "edition",
    replace: str = "all",
) -> None:
    """Write ``df`` with one directory per value of ``partition_col``.

    ``replace='all'`` replaces the whole table (the overwrite mode is pinned to
    static, whatever the session default); ``replace='present'`` replaces only
    the partitions that ``df`` holds and leaves the others untouched.

    Each union branch of a unified table holds one edition, so every task
    writes into one partition directory and no shuffle is needed before the
    write.
    """
    if replace not in ("all", "present"):
        raise ValueError("replace must be 'all' or 'present'")
    mode = "static" if replace == "all" else "dynamic"
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(partition_col)
        .parquet(path)
    )


def partitioned_scan(spark: SparkSession, path: str, schema: StructType = UNIFIED_SCHEMA) -> DataFrame:
    """Read a partitioned table under a declared schema.

    With the schema declared, the partition column keeps its declared type
    (the edition stays a string even when every label looks like a number),
    and filters on it prune directories before any file is opened.
    """
    return spark.read.schema(schema).parquet(path)
