"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before left, decides on all of them
and returns what stays, in the columns of ``documents``; the last returns the
place of every piece of text in the training sequences. Results are written and
read again between stages, so that a stage can be inspected and run again.

    from corpus_pipeline import run
    run(spark, "s3://bucket/corpus").write.parquet("s3://bucket/sequences")
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.credentials import fit_detector, redact_secrets
from surveylake.llm.decontamination import find_leaks
from surveylake.llm.jobs import GOOD_SCORE, SEQUENCE_TOKENS, quality_model, tokenizer_file
from surveylake.llm.packing import pack, tokenized_pieces
from surveylake.llm.quality_classifier import score_quality
from surveylake.llm.similarity_join import similar_documents
from surveylake.session import job_root
from surveylake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good. Empty ones give it no evidence and stay."""
    scored = score_quality(docs, quality_model(spark, sf_dir), to="_score")
    return scored.where(F.col("_score") >= GOOD_SCORE).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id.

    Rows repeated under one id count as copies too. Rows without an id stay.
    """
    copies = similar_documents(docs).where("component_id != doc_id").select("doc_id").distinct()
    # Repeated ids are thinned out before the shuffle, and missing ones never share a task.
    left = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(copies, "doc_id", "left_anti")
    return left.select(docs.columns).union(docs.where("doc_id is null"))


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    leaked = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of every credential."""
    return redact_secrets(docs, fit_detector(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces of tokens and their places in the training sequences."""
    return pack(tokenized_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS).drop("ids"), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_similar),
    ("benchmark_leaks", drop_leaked),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; what they return is kept in a new folder."""
    root = f"{job_root(spark, 'corpus_pipeline', sf_dir)}/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
