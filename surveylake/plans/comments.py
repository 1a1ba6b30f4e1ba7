"""Free-text comments: redaction before publishing and word frequencies.

Everything runs as built-in regular-expression functions on the executors;
comments are processed whole, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.text import col_ref
from surveylake.operators.rank import top_k_per_group
from surveylake.operators.schema import union_editions
from surveylake.plans.editions import cleaned_sources
from surveylake.plans.quality import COMMENT_SUFFIX, find_column

# Personal data removed from comments: e-mail addresses, then Brazilian phone
# numbers written as "(dd) 9dddd-dddd", "(dd) dddd-dddd" and so on.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_PATTERN = r"\(\d{2}\) ?9?\d{4}-\d{4}"
EMAIL_TOKEN = "[email]"
PHONE_TOKEN = "[phone]"

# Words are maximal runs of Unicode letters; shorter ones are ignored.
WORD_PATTERN = r"\p{L}+"
MIN_WORD_LENGTH = 3


def redact(c: Column) -> Column:
    """The comment with e-mail addresses and then phone numbers replaced by tokens."""
    return F.regexp_replace(F.regexp_replace(c, EMAIL_PATTERN, EMAIL_TOKEN), PHONE_PATTERN, PHONE_TOKEN)


def comment_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """(edition, respondent_id, comment) for every export row with a non-null comment."""
    frames = []
    for edition, cleaned in cleaned_sources(spark, source_root).items():
        name = find_column(cleaned.columns, (COMMENT_SUFFIX,))
        comment = col_ref(name) if name else F.lit(None).cast("string")
        frames.append(
            cleaned.select(
                F.lit(edition).alias("edition"),
                col_ref(cleaned.columns[0]).cast("string").alias("respondent_id"),
                comment.alias("comment"),
            ).where(F.col("comment").isNotNull())
        )
    return union_editions(frames)


def redact_comments(comments: DataFrame) -> DataFrame:
    """The comments with personal data replaced; all other text unchanged."""
    return comments.withColumn("comment", redact(F.col("comment")))


def redact_cleaned_table(cleaned: DataFrame) -> DataFrame:
    """A cleaned edition table whose comment column carries the redacted text."""
    name = find_column(cleaned.columns, (COMMENT_SUFFIX,))
    if name is None:
        return cleaned
    return cleaned.withColumn(name, redact(col_ref(name)))


def comment_top_words(comments: DataFrame, k: int = 20) -> DataFrame:
    """Per edition, the ``k`` most frequent words of the lower-cased comments."""
    words = comments.select(
        "edition", F.explode(F.regexp_extract_all(F.lower(F.col("comment")), F.lit(WORD_PATTERN), 0)).alias("word")
    ).where(F.length("word") >= MIN_WORD_LENGTH)
    counts = words.groupBy("edition", "word").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, ["edition"], "n", "word", k).select("edition", "rank", "word", "n")
