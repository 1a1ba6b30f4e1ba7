"""The dataset manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from surveylake.llm.manifest import fold_proof, proof_digests, prove_records, record_digest

SCHEMA = "doc_id long, lang string, text string, root_of string"


def _hash(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _value(v) -> str:
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def _climb(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _siblings(levels: list[list[str]], i: int) -> list[str]:
    out = []
    for level in levels[:-1]:
        run = i // 8 * 8
        out += level[run:i] + level[i + 1 : run + 8]
        i //= 8
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    # Groups of one, of exactly 8 and 512 records, of one more, and without a name; texts null, empty and long.
    sizes = {None: 3, "": 1, "de": 8, "en": 513, "é": 512, "z" * 300: 65, "日本": 9}
    texts = [None, "", "Aé\n", "x" * 100_000]
    return [(1000 * g + i, lang, texts[i % 4], None) for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]


def test_roots_and_proofs_match_a_plain_tree(spark, rows):
    records = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", record_digest(["doc_id", "lang", "text"]))
    got = {
        r.doc_id: (r.subroot, r.root, r.siblings, r.folded)
        for r in prove_records(records.drop("text"), "leaf", "lang", "doc_id")
        .select("doc_id", "subroot", "root", proof_digests().alias("siblings"), fold_proof("leaf").alias("folded"))
        .collect()
    }
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    of = {lang: [r for r in rows if r[1] == lang] for lang in langs}
    trees = {lang: _climb([_hash(map(_value, r[:3])) for r in of[lang]]) for lang in langs}
    over = _climb([trees[lang][-1][0] for lang in langs])
    root = over[-1][0]
    expected = {
        r[0]: (trees[lang][-1][0], root, "".join(_siblings(trees[lang], i) + _siblings(over, g)), root)
        for g, lang in enumerate(langs)
        for i, r in enumerate(of[lang])
    }
    assert got == expected


def test_a_changed_record_no_longer_leads_to_the_root(spark, rows):
    records = spark.createDataFrame(rows, SCHEMA)
    found = record_digest(["doc_id", "lang", "root_of"]).alias("found")
    records = records.select("doc_id", "lang", record_digest(["doc_id", "lang", "text"]).alias("leaf"), found)
    proved = prove_records(records, "leaf", "lang", "doc_id").select("doc_id", (fold_proof("found") == F.col("root")).alias("ok"))
    # Reading null in place of the text changes nothing only where it was null.
    assert {r.doc_id for r in proved.collect() if r.ok} == {r[0] for r in rows if r[2] is None}


def test_repeated_and_missing_records(spark):
    rows = [(1, "a", "x", None)] * 3 + [(None, None, None, None)]
    records = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", record_digest(["doc_id", "text"]))
    proved = prove_records(records, "leaf", "lang", "doc_id")
    folded = proved.select("root", fold_proof("leaf").alias("folded")).collect()
    assert len(folded) == 4 and len({x for r in folded for x in r}) == 1
    assert prove_records(records.limit(0), "leaf", "lang", "doc_id").collect() == []
