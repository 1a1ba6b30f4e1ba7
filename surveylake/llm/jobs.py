"""The operators applied to the tables of a source folder.

Every job takes ``(spark, source_root)``, reads whole tables and returns one row
per record: keys, counts and digests from which the operator's full output can
be verified.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.decontamination import find_leaks
from surveylake.llm.language_model import score_corpus
from surveylake.llm.packing import pack, tokenized_pieces
from surveylake.llm.quality_classifier import fit_quality, score_quality
from surveylake.llm.quality_rules import apply_quality_rules, text_counts
from surveylake.llm.credentials import KINDS, find_secrets, fit_detector
from surveylake.llm.sharding import assign_shards, rendezvous_shard
from surveylake.llm.similarity_join import similar_documents
from surveylake.llm.url_filter import ALLOW, BLOCK, judge_urls
from surveylake.sources.tables import read_table

#: Tokens of a training sequence.
SEQUENCE_TOKENS = 2048
#: Shards of the training set, equal in weight.
SHARDS = 16
#: Texts with fewer words, or a larger percentage of words in repeated passages, are rejected whatever their source.
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: What to do with pages below a domain and path.
URL_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
#: A text is predicted good from this score on.
GOOD_SCORE = 0.5
#: Words in the longest sequences that the language model knows.
SEQUENCE_WORDS = 2


def tokenizer_file() -> str:
    """The tokenizer of the training run, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of ``SEQUENCE_TOKENS``."""
    pieces = tokenized_pieces(read_table(spark, source_root, "documents"), tokenizer_file(), SEQUENCE_TOKENS)
    return pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def shard_documents(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document's shard and slot, and its shard if one more were added."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, source_root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    weights = dict.fromkeys(range(SHARDS), 1.0)
    return assign_shards(records, "doc_id", weights).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        rendezvous_shard(F.col("doc_id"), weights | {SHARDS: 1.0}).alias("grown_shard"),
    )


def _held_out() -> Column:
    """Rows that no quality model learns from, about a third of the keys."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def quality_model(spark: SparkSession, source_root: str):
    """The quality classifier fitted to the labelled documents that are not held out."""
    labels = read_table(spark, source_root, "labels").where(~_held_out()).select("doc_id", "quality")
    return fit_quality(read_table(spark, source_root, "documents"), labels)


def score_documents(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document's quality score and prediction."""
    docs = read_table(spark, source_root, "documents").select("doc_id", "text")
    return score_quality(docs, quality_model(spark, source_root)).select(
        "doc_id",
        F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def filter_documents(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    docs = read_table(spark, source_root, "documents").select("doc_id", "text", "lang", "source")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = text_counts(docs).drop("text").withColumn("base_failed", failed)
    return apply_quality_rules(counted).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def judge_pages(spark: SparkSession, source_root: str) -> DataFrame:
    """Every page's host and path, the URL rule that fits, and the verdict."""
    return judge_urls(read_table(spark, source_root, "pages"), URL_RULES)


def find_document_secrets(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document's credentials: counts and digest of those that patterns find, and all spans."""
    docs = read_table(spark, source_root, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_detector(docs)).drop("text")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias("n_" + kind) for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(joined(of(*KINDS)).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )


def join_similar_documents(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document's number of shingles and the group of similar documents it belongs to."""
    return similar_documents(read_table(spark, source_root, "documents"))


def find_benchmark_leaks(spark: SparkSession, source_root: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and the words that differ."""
    return find_leaks(read_table(spark, source_root, "documents"), read_table(spark, source_root, "benchmark"))


def score_likelihood(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document's log10 probability, under a model of those that are not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, source_root, "documents").select("doc_id", "text", (~held_out).alias("learnt"))
    scores, model = score_corpus(docs, "learnt", SEQUENCE_WORDS)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
