"""Typed exports and the reference tables against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from surveylake.plans import jobs
from surveylake.plans.editions import cleaned_sources
from surveylake.plans.typed import column_summary, numeric_types, write_typed
from surveylake.sources.tables import read_column_map


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def test_tabulation_book(spark, source):
    expected = {}
    column_map = read_column_map(spark, source)
    for edition, df in cleaned_sources(spark, source).items():
        mapped = {t.name: t.source for t in column_map[edition]}
        several = {mapped[c] for c in ("languages", "clouds", "genai_usage")}
        questions = [c for c, t in df.dtypes[1:] if t == "string" and c != "ano_pesquisa" and not re.search("(_envio|comentarios_finais)$", c)]
        counts, bases = Counter(), Counter()
        for r in df.drop("data_ingestao_silver").collect():
            groups = [("total", "total")] + [(b, r[mapped[b]]) for b in ("gender", "region", "job_role", "seniority") if mapped[b] in df.columns]
            for q in questions:
                text = r[q] or ""
                given = {p.strip(" ") for p in re.split(",[\t\n\x0b\f\r ]*", text)} - {""} if q in several else {text} if text.strip(" ") else set()
                for b, g in groups:
                    if given and g is not None and g.strip(" "):
                        bases[q, b, g] += 1
                        counts.update((q, b, g, a) for a in given)
        expected |= {(edition, *k): (n, bases[k[:3]]) for k, n in counts.items()}
    rows = jobs.tabulation_book(spark, source).collect()
    assert {tuple(r)[:5]: (r.n, r.base) for r in rows} == expected and len(rows) == len(expected)
    assert all(r.pct == pytest.approx(100 * r.n / r.base) for r in rows)


def test_typed_exports(spark, source):
    got = {(r.edition, r.column_name): r for r in jobs.typed_exports(spark, source).collect()}
    reported = {(r.edition, r.column_name): r.coerced_type for r in jobs.coerce_numeric(spark, source).collect()}
    seen = defaultdict(set)
    for edition, df in cleaned_sources(spark, source).items():
        rows = df.drop("data_ingestao_silver").collect()
        for name, kind in df.dtypes:
            r = got[edition, name]
            seen[edition].add(name)
            if name == "data_ingestao_silver":
                continue
            new = kind if name in ("id", "p0_a_token", "ano_pesquisa") else reported.get((edition, name), kind)
            assert r.data_type == ("double" if kind.startswith("decimal") else new), name
            values = [x[name] for x in rows if x[name] is not None and not (kind == "string" != new and x[name] == "")]
            assert r.filled == len(values), name
            if r.data_type in ("int", "bigint", "double") and values:
                numbers = [float(v) for v in values]
                assert (r.lowest, r.highest) == (min(numbers), max(numbers))
                assert r.mean == pytest.approx(sum(numbers) / len(numbers))
            else:
                assert r.lowest is r.highest is r.mean is None
    assert {e for e, _ in got} == {*seen, "pulse_2026"}


def test_numbers_of_every_kind(spark, scratch):
    columns = "id string, whole string, large string, part string, zip string, none string, `a.b` decimal(5,2)"
    df = spark.createDataFrame([("1", "+7", "9" * 25, ".5", "01 ", "", None), ("2", "", "1", "1e3", "2", None, None)], columns)
    assert numeric_types(df) == {"whole": "bigint", "large": "double", "part": "double"}
    got = {r.column_name: tuple(r)[2:] for r in write_typed({"e": df}, f"{scratch}/typed_kinds").collect()}
    assert got["id"] == ("string", 2, None, None, None) and got["whole"] == ("bigint", 1, 7.0, 7.0, 7.0)
    assert got["part"] == ("double", 2, 0.5, 1000.0, 500.25) and got["large"][:3] == ("double", 2, 1.0)
    assert got["a.b"] == ("double", 0, None, None, None) and got["none"] == ("string", 1, None, None, None)
    assert column_summary("e", df.limit(0)).where("filled != 0").count() == 0
