"""Session settings and the warehouse folder where jobs write their tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Session setting naming the folder under which jobs write cleaned, unified,
# report and quarantine tables. When unset, a folder below the cluster's
# shared checkpoint directory (spark.checkpoint.dir) is used, and without one
# a folder below the session's SQL warehouse (spark.sql.warehouse.dir).
WAREHOUSE_CONF = "spark.surveylake.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"
SQL_WAREHOUSE_CONF = "spark.sql.warehouse.dir"

# Settings the jobs rely on: adaptive execution (coalesces small shuffles and
# splits skewed ones at run time), UTC session time and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(
    app_name: str = "surveylake",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, from the session settings."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables (see ``WAREHOUSE_CONF``)."""
    value = spark.conf.get(WAREHOUSE_CONF, None)
    if value:
        return value.rstrip("/")
    cp = checkpoint_dir(spark)
    if cp:
        return cp.rstrip("/") + "/surveylake-warehouse"
    sql_wh = spark.conf.get(SQL_WAREHOUSE_CONF, None)
    if not sql_wh:
        raise RuntimeError(f"no warehouse folder: set {WAREHOUSE_CONF} or {CHECKPOINT_CONF}")
    return sql_wh.rstrip("/") + "/surveylake"


def job_root(spark: SparkSession, job: str, source_root: str) -> str:
    """A stable folder for one job over one source folder.

    The same job over the same sources always writes to the same place, so a
    rerun after a stop replaces what the stopped run left behind.
    """
    digest = hashlib.sha1(source_root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{warehouse_root(spark)}/{job}/{digest}"
