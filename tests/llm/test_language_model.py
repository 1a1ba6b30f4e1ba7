"""The language model against plain Python, and the compact sequences it is kept in."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surveylake.llm import language_model as LM
from surveylake.llm.elias_fano import EliasFano, pack_arrays, view_arrays

# Texts made up for the test: missing, empty, white space of all kinds, repeated, of one word, and with upper case.
TEXTS = [None, "", " \t\n\x0b\x0c\r ", "The cat", "the cat\nsat", "the  CAT sat on the mat", "É é\x1c\x85x a\xa0b", "x " * 500, "x " * 500]
SCHEMA = "doc_id long, text string, score string"


def _words(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().lower().split()] + ["\n"]


def _tables(order: int) -> list[Counter]:
    tables = [Counter() for _ in range(order + 1)]
    for words in ([" ", *_words(t)] for t in TEXTS):
        for i in range(len(words)):
            for k in range(1, order + 1):
                if i + k <= len(words):
                    tables[k][tuple(words[i : i + k])] += 1
    return tables


def _log10(text: str | None, tables: list[Counter], order: int) -> float:
    """Interpolated absolute discounting, by its definition."""
    words = [" ", *_words(text)]
    single = {w: n for (w,), n in tables[1].items() if w != " "}
    total = 0.0
    for i in range(1, len(words)):
        p = (single.get(words[i], 0) + 1) / (sum(single.values()) + len(single) + 1)
        for k in range(2, order + 1):
            if i - k + 1 < 0:
                continue
            context, n = tuple(words[i - k + 1 : i]), tables[k - 1][tuple(words[i - k + 1 : i])]
            if not n:
                continue
            # What follows an end is nothing: it counts as seen once where a sequence stops.
            seen = Counter(tables[k])
            for c, m in tables[k - 1].items():
                if k > 2 and c[-1] == "\n":
                    seen[*c, None] = m
            once, twice = (sum(x == m for x in seen.values()) for m in (1, 2))
            off = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
            followers = [x for g, x in tables[k].items() if g[:-1] == context]
            own = tables[k][*context, words[i]]
            p = (own - off if own else 0) / n + off * len(followers) / n * p
        total += math.log10(p)
    return total


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_brute_force(spark, order):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA)
    new = [*TEXTS, "the dog sat", "mat mat the", "unknown"]
    model = LM.fit_language_model(docs, order)
    got = {r.doc_id: r for r in LM.score_texts(spark.createDataFrame([(i, t, "x") for i, t in enumerate(new)], SCHEMA), model).collect()}
    tables = _tables(order)
    known = {w for (w,) in tables[1]}
    assert len(got) == len(new)
    for i, text in enumerate(new):
        words = _words(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in known for w in words))
        # Shares are stored in steps of 8.6 percent.
        assert got[i].score == pytest.approx(_log10(text, tables, order), abs=0.03 * len(words))


def test_shards_and_blocks_do_not_change_counts(spark, monkeypatch):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices("abcdefghijklmnop", k=draw.randint(0, 60)) + ["the"] * (i % 40)), "x") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = LM.fit_language_model(docs)
    before = {r.doc_id: r for r in LM.score_texts(docs, whole).collect()}
    monkeypatch.setattr(LM, "BLOCK_CHARS", 700)
    monkeypatch.setattr(LM, "SHARD_CHARS", 3000)
    model = LM.fit_language_model(docs)
    after = {r.doc_id: r for r in LM.score_texts(docs, model).collect()}
    assert model.shards > 5 and (model.totals.tokens, model.totals.types) == (whole.totals.tokens, whole.totals.types)
    for i, r in before.items():
        assert (after[i].n_tokens, after[i].n_known) == (r.n_tokens, r.n_known)
        assert after[i].base_score == pytest.approx(r.base_score)
        # Each shard finds its own discount.
        assert after[i].score == pytest.approx(r.score, rel=0.1, abs=0.5)


def test_learning_and_scoring_at_once_gives_the_same(spark):
    rows = [(i, t, i % 3 != 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learnt boolean")
    both, totals = LM.score_corpus(docs, "learnt", 3)
    model = LM.fit_language_model(docs.where("learnt"), 3)
    apart = {r.doc_id: r for r in LM.score_texts(docs, model).collect()}
    assert (totals.tokens, totals.types) == (model.totals.tokens, model.totals.types)
    for r in both.collect():
        assert r[:4] == pytest.approx(apart[r.doc_id][:4])
        # What frequent words leave is kept exactly, what others do in steps.
        assert r.score == pytest.approx(apart[r.doc_id].score, abs=0.02 * r.n_tokens)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = LM.fit_language_model(none)
    assert LM.score_texts(none, model).collect() == []
    r = LM.score_texts(spark.createDataFrame([(None, "a b", None)], SCHEMA), model).first()
    assert (r.doc_id, r.n_tokens, r.n_known, r.score) == (None, 3, 0, 0.0)


@settings(deadline=None, max_examples=60)
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)), st.integers(0, 63))
def test_compact_sequences_find_what_they_hold(held, asked, shift):
    values = np.array(sorted({v >> shift for v in held}), dtype=np.uint64)
    sequence = EliasFano(view_arrays(pack_arrays(EliasFano.encode(values, "v"))), "v")
    assert (sequence[np.arange(len(values))] == values).all()
    wanted = np.array([v >> shift for v in asked] + values.tolist(), dtype=np.uint64)
    place = {v: i for i, v in enumerate(values.tolist())}
    assert sequence.find(wanted).tolist() == [place.get(v, -1) for v in wanted.tolist()]
