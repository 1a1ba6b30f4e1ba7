"""Named access to written tables: catalog tables and SQL views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from surveylake.operators.schema import UNIFIED_SCHEMA


def _quote(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _define(spark: SparkSession, name: str, location: str, schema: StructType, partition_col: str) -> None:
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(
        f"CREATE TABLE {_quote(name)} ({columns}) USING parquet "
        f"PARTITIONED BY ({_quote(partition_col)}) LOCATION {_text(location)}"
    )


def catalog_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType = UNIFIED_SCHEMA,
    partition_col: str = "edition",
) -> DataFrame:
    """Register the Parquet table at ``location`` as the catalog table ``name``.

    The table is external (dropping it keeps the files) and partitioned by
    ``partition_col``; its partition directories are then discovered, without
    which queries by name would see no rows.
    """
    _define(spark, name, location, schema, partition_col)
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_partitions(
    spark: SparkSession,
    name: str,
    location: str,
    folders: Mapping[str, str],
    schema: StructType = UNIFIED_SCHEMA,
    partition_col: str = "edition",
) -> DataFrame:
    """Register a table whose partitions lie in folders of their own as the catalog table ``name``.

    ``folders`` maps each value of ``partition_col`` to its folder. Dropping the table keeps the files.
    """
    _define(spark, name, location, schema, partition_col)
    for value, folder in folders.items():
        spark.sql(f"ALTER TABLE {_quote(name)} ADD PARTITION ({_quote(partition_col)} = {_text(value)}) LOCATION {_text(folder)}")
    return spark.table(name)


def sql_view(df: DataFrame, name: str) -> str:
    """Expose ``df`` to SQL as the temporary view ``name``; returns the name."""
    df.createOrReplaceTempView(name)
    return name
