"""Cutting the lineage of intermediate results in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from surveylake.session import checkpoint_dir, warehouse_root


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's checkpoint folder, so that
    later steps neither repeat the work nor depend on any one executor.

    The folder is the one the session names; only a session without any gets a
    folder below its warehouse.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark) or warehouse_root(spark) + "/checkpoints")
    return df.checkpoint()
