"""The chart analyses on a six-row table written for the test.

The rows are made up; they hold the edge cases the analyses must keep:
blank and null roles, a hidden seniority level, a band just above the
high-pay marker, repeated and empty choices, and mixed AI answers.
"""

from __future__ import annotations

import pytest

from surveylake.operators.schema import UNIFIED_SCHEMA
from surveylake.plans import analyses as A

ROWS = [
    ("2025_2026", "Analyst", "Júnior", "Feminino", "de R$ 16.001 a R$ 20.000", "Uso gratuito", "Python, SQL"),
    ("2025_2026", "Analyst", "Pleno", "Masculino", "de R$ 20.001 a R$ 40.000", "Não utilizo IA", "SQL ,SQL,"),
    ("2025_2026", "Engineer", "Pleno", "Masculino", "Acima de R$ 40.001", "não utilizo IA", None),
    ("2025_2026", " ", " ", "Feminino", "Acima de R$ 40.001", "Uso pago, Não utilizo IA", "R"),
    ("2025_2026", None, "Trainee", "Outro", None, None, "Python"),
    ("2023", "Analyst", "Sênior", "Masculino", "Acima de R$ 40.001", None, "Scala"),
]


@pytest.fixture(scope="module")
def unified(spark):
    full = []
    for i, (edition, role, level, gender, band, genai, langs) in enumerate(ROWS):
        full.append(
            (str(i), 30, gender, None, None, None, None, role, level, band, None, genai, langs, None, edition)
        )
    return spark.createDataFrame(full, UNIFIED_SCHEMA)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_top_roles_drop_blank_and_null(unified):
    assert _rows(A.top_roles(unified), "rank", "label", "n") == [(1, "Analyst", 2), (2, "Engineer", 1)]


def test_seniority_shares_keep_hidden_levels_in_denominator(unified):
    got = {(r.grp, r.category): (r.n, r.pct, r.position) for r in A.seniority_by_edition(unified).collect()}
    assert got[("2023", "Sênior")] == (1, 100.0, 3)
    assert got[("2023", "Júnior")] == (0, 0.0, 1)
    assert got[("2025_2026", "Júnior")] == (1, 25.0, 1)
    assert got[("2025_2026", "Pleno")] == (2, 50.0, 2)
    assert got[("2025_2026", "Sênior")] == (0, 0.0, 3)
    assert ("2025_2026", "Especialista/Staff+") not in got


def test_high_pay_volume_keeps_blank_roles_and_breaks_ties_by_label(unified):
    assert _rows(A.high_pay_volume(unified), "rank", "label", "n") == [(1, " ", 1), (2, "Analyst", 1), (3, "Engineer", 1)]


def test_high_pay_rate_support_threshold(unified):
    assert A.high_pay_rate(unified).count() == 0
    got = _rows(A.high_pay_rate(unified, min_support=1), "rank", "label", "pct")
    assert got == [(1, " ", 100.0), (2, "Engineer", 100.0), (3, "Analyst", 50.0)]


def test_gender_share_leaves_other_answers_out(unified):
    got = {(r.grp, r.category): r.pct for r in A.gender_by_edition(unified).collect()}
    assert got == {
        ("2023", "Feminino"): 0.0,
        ("2023", "Masculino"): 100.0,
        ("2025_2026", "Feminino"): 50.0,
        ("2025_2026", "Masculino"): 50.0,
    }


def test_language_mentions_count_repeats_and_empty_pieces(unified):
    got = _rows(A.top_languages(unified), "label", "n")
    assert got == [("", 1), ("Python", 2), ("R", 1), ("SQL", 3)]
    ranks = {r.label: r.rank for r in A.top_languages(unified).collect()}
    assert ranks == {"SQL": 1, "Python": 2, "": 3, "R": 4}


def test_genai_marker_is_case_sensitive(unified):
    got = {(r.grp, r.category): r.pct for r in A.genai_by_edition(unified).collect()}
    assert got == {("2025_2026", "Não usa"): 50.0, ("2025_2026", "Usa IA"): 50.0}
