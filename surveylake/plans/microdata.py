"""Open microdata in which nobody stands out.

Respondents are published in groups that share all that could identify them. Who
has too few companions is put into a larger area, and left out if that is not
enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.operators.schema import UNIFIED_COLUMNS
from surveylake.sources.parquet import parquet_sink
from surveylake.sources.versions import VersionedTable

#: The smallest group that is published.
MIN_GROUP = 5
IDENTIFYING = ("edition", "age_decade", "gender", "ethnicity", "state", "region")
#: What is left out for rows that still wait, one more each round.
WIDENED = ("state", "region")

ANSWERS = tuple(c for c, _ in UNIFIED_COLUMNS if c not in ("respondent_id", "age", *IDENTIFYING))
MICRODATA_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "age_decade" else T.StringType()) for c in (*IDENTIFYING, *ANSWERS)]
)


def _key(columns: tuple[str, ...]) -> Column:
    """Equal for rows that agree in ``columns``, null included; never null itself."""
    return F.to_json(F.array(*[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in columns]))


def release_microdata(respondents: DataFrame) -> DataFrame:
    """The answers of everybody who can be published, without ids.

    ``respondents`` has the unified columns, one row per respondent. Age is given in
    decades. Rounds are decided on the sizes of groups, a table as small as the
    number of different combinations; respondents are joined with it once.
    """
    rows = respondents.withColumn("age_decade", (F.floor(F.col("age") / 10) * 10).cast("int")).withColumn("_group", _key(IDENTIFYING))
    groups = rows.groupBy("_group", *IDENTIFYING).agg(F.count(F.lit(1)).alias("_n"))
    # The number of columns left out when the group was large enough; null while it waits.
    left_out = F.lit(None).cast("int")
    for k in range(len(WIDENED) + 1):
        agreeing = _key(tuple(c for c in IDENTIFYING if c not in WIDENED[:k]))
        waiting = F.sum(F.when(F.col("_left_out").isNull(), F.col("_n"))).over(Window.partitionBy("_key"))
        groups = groups.withColumn("_left_out", left_out).withColumn("_key", agreeing).withColumn("_size", waiting)
        left_out = F.coalesce("_left_out", F.when(F.col("_size") >= MIN_GROUP, F.lit(k)))
    decided = groups.select("_group", left_out.alias("_left_out")).where("_left_out is not null")
    released = rows.join(decided, "_group")
    for k, c in enumerate(WIDENED, start=1):
        released = released.withColumn(c, F.when(F.col("_left_out") < k, F.col(c)))
    return released.select(*IDENTIFYING, *ANSWERS)


def small_groups(microdata: DataFrame) -> DataFrame:
    """Combinations of identifying values that fewer than ``MIN_GROUP`` rows share."""
    return microdata.groupBy(*IDENTIFYING).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < MIN_GROUP)


def publish_microdata(table: VersionedTable, microdata: DataFrame) -> DataFrame:
    """Writes ``microdata``, checks what was written, and only then makes it the published version."""
    folder = table.new_folder("microdata")
    parquet_sink(microdata, folder)
    written = table.spark.read.schema(MICRODATA_SCHEMA).parquet(folder)
    found = small_groups(written).limit(1).count()
    if found:
        raise ValueError(f"not published: some combinations of {', '.join(IDENTIFYING)} have fewer than {MIN_GROUP} rows")
    table.commit(lambda parts: {"microdata": {"folder": folder}})
    return written
