"""Clean rows, links between answers and pay drivers against plain Python versions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from surveylake.operators.schema import UNIFIED_NAMES, UNIFIED_SCHEMA
from surveylake.plans import jobs
from surveylake.plans.curation import ANSWER_COLUMNS, answer_repairs, apply_repairs, one_region_per_state
from surveylake.plans.drivers import FACTORS
from surveylake.plans.quality import dedupe_respondents

MULTI = ("languages", "clouds", "genai_usage")


def clean(rows: list[dict]) -> list[dict]:
    def pieces(column, text):
        found = re.split(",[\t\n\x0b\f\r ]*", text) if column in MULTI else [text]
        return [p.strip(" ") for p in found if p.strip(" ")]

    spellings = defaultdict(Counter)
    for r in rows:
        for c in ANSWER_COLUMNS:
            for p in pieces(c, r[c] or ""):
                spellings[c, p.lower()][p] += 1
    best = {k: min(n, key=lambda p: (-n[p], p)) for k, n in spellings.items()}
    out = []
    for r in rows:
        new = {c: ", ".join(dict.fromkeys(best[c, p.lower()] for p in pieces(c, r[c] or ""))) or None for c in ANSWER_COLUMNS}
        age = r["age"] if r["age"] is not None and 16 <= r["age"] <= 80 else None
        out.append(r | new | {"age": age})
    regions = defaultdict(Counter)
    for r in out:
        regions[r["state"]][r["region"]] += 1
    usual = {s: min(n, key=lambda g: (-n[g], g is None, g or "")) for s, n in regions.items() if s is not None}
    return [r | {"region": usual.get(r["state"], r["region"])} for r in out]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def curated(spark, source) -> list[dict]:
    return [r.asDict() for r in jobs.curate_unified(spark, source).collect()]


def test_clean_rows(spark, source, curated):
    expected = clean([r.asDict() for r in dedupe_respondents(spark, source).collect()])
    assert Counter(tuple(r.values()) for r in curated) == Counter(tuple(r.values()) for r in expected)


def test_cleaning_again_changes_nothing(spark):
    answers = [(" Dev ", "Go, GO,, go, C", "SP", "Sul"), ("dev", ",", "sp", None), ("dev", "C,\tGo", "SP ", None), (None, " ", None, "x"), ("  ", "É, é", "", "X ")]
    rows = []
    for i, (role, languages, state, region) in enumerate(answers):
        known = {"respondent_id": str(i), "age": 15 + i, "job_role": role, "languages": languages, "state": state, "region": region, "edition": "e"}
        rows.append(tuple(known.get(c) for c in UNIFIED_NAMES))
    df = spark.createDataFrame(rows, UNIFIED_SCHEMA)
    once = one_region_per_state(apply_repairs(df, answer_repairs(df)))
    got = sorted(tuple(r) for r in once.select("respondent_id", "age", "job_role", "languages", "state", "region").collect())
    assert got == [
        ("0", None, "dev", "Go, C", "SP", None),
        ("1", 16, "dev", None, "SP", None),
        ("2", 17, "dev", "C, Go", "SP", None),
        ("3", 18, None, None, None, "X"),
        ("4", 19, None, "É", None, "X"),
    ]
    assert answer_repairs(once).count() == 0


def test_associations(spark, source, curated):
    single = [c for c in ANSWER_COLUMNS if c not in MULTI]
    expected = {}
    for edition in {r["edition"] for r in curated}:
        rows = [r for r in curated if r["edition"] == edition]
        tools = {(c, t) for r in rows for c in ("languages", "clouds") if r[c] is not None for t in r[c].split(", ")}
        answers = []
        for r in rows:
            own = {c: r[c] for c in single}
            own["genai_usage"] = None if r["genai_usage"] is None else "Não utilizo" in r["genai_usage"]
            answers.append(own | {f"{c}: {t}": None if r[c] is None else t in r[c].split(", ") for c, t in tools})
        for q, p in combinations(sorted(answers[0]), 2):
            cells = Counter((a[q], a[p]) for a in answers if a[q] is not None and a[p] is not None)
            a, b = Counter(), Counter()
            for (x, y), n in cells.items():
                a[x] += n
                b[y] += n
            n, k = cells.total(), min(len(a), len(b))
            if k > 1:
                chi = sum((cells[x, y] - a[x] * b[y] / n) ** 2 / (a[x] * b[y] / n) for x in a for y in b)
                expected[edition, q, p] = (n, math.sqrt(chi / n / (k - 1)))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.answer_associations(spark, source).collect()}
    assert got.keys() == expected.keys() and got
    for k, (n, v) in expected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(v, abs=1e-7), k


def test_pay_drivers(spark, source, curated):
    got = {(r.edition, r.factor, r.category): (r.n, r.high_pay, r.odds_ratio) for r in jobs.pay_drivers(spark, source).collect()}
    expected = {}
    for edition in {r["edition"] for r in curated}:
        rows = [r for r in curated if r["edition"] == edition and r["salary_band"] is not None]
        y = np.array(["16.001" in r["salary_band"] or "acima de" in r["salary_band"].lower() for r in rows], float)
        if not 0 < y.sum() < len(y):
            continue
        names = sorted({(f, r[f]) for r in rows for f in FACTORS}, key=str)
        x = np.array([[1.0, *(r[f] == c for f, c in names)] for r in rows])
        penalty = np.diag([0.0] + [1.0] * len(names))
        b = np.zeros(len(names) + 1)
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ b))
            b -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ b)
        for i, (f, c) in enumerate(names, start=1):
            expected[edition, f, c] = (x[:, i].sum(), (x[:, i] * y).sum(), math.exp(b[i]))
    assert got.keys() == expected.keys() and got
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-6), k
