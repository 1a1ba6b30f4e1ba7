"""CSV exports as the survey tool writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
    infer_types: bool = True,
) -> DataFrame:
    """Read a CSV export: header row, quoted fields that may hold line breaks,
    doubled quotes as escapes.

    Column types are inferred only when no ``schema`` is given (inference costs
    an extra pass over the file); without ``infer_types`` all columns are text,
    each value as it stands in the file. With ``multi_line=True`` each file is parsed
    by a single task, because a record may span lines; an edition exported as
    many files still reads in parallel, one task per file. Pass
    ``multi_line=False`` for exports known to have no line breaks in fields:
    Spark then splits large files across tasks.
    """
    reader = spark.read.options(header=True, multiLine=multi_line, escape='"', quote='"')
    if schema is None:
        reader = reader.option("inferSchema", infer_types)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, quoting as ``csv_scan`` reads it.

    Leading and trailing spaces are written as they are, so blank answers
    read back as blanks and not as nulls.
    """
    (
        df.write.mode("overwrite")
        .options(
            header=True,
            escape='"',
            quote='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .csv(path)
    )
