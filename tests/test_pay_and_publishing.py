"""Salaries, the pay gap, changes between editions, microdata and proposed maps, against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from surveylake.plans import jobs, microdata
from surveylake.plans import quality as Q
from surveylake.plans.editions import unified_view
from surveylake.plans.pay import band_limits, salary_report
from surveylake.sources.versions import VersionedTable


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def people(spark, source) -> list:
    return unified_view(spark, source).collect()


def _band(text: str | None) -> tuple[float, float] | None:
    text = (text or "").strip(" ").lower()
    amounts = [float(a.replace(".", "")) for a in re.findall(r"r\$ ([0-9.]+)", text)]
    if text.startswith("menos de") and len(amounts) == 1:
        return 0.0, amounts[0]
    if text.startswith("acima de") and len(amounts) == 1:
        return amounts[0], math.inf
    return (amounts[0], amounts[1]) if text.startswith("de r$") and len(amounts) == 2 else None


def test_median_salaries(spark, source, people):
    groups = defaultdict(list)
    for r in people:
        for d in ("job_role", "seniority", "region", "gender"):
            if _band(r.salary_band) and (r[d] or "").strip(" "):
                groups[r.edition, d, r[d]].append(_band(r.salary_band))
    expected = {}
    for key, bands in groups.items():
        if len(bands) >= 10:
            counts, below = Counter(bands), 0
            for low, high in sorted(counts):
                if below + counts[low, high] >= len(bands) / 2:
                    part = (len(bands) / 2 - below) / counts[low, high]
                    expected[key] = (len(bands), low if high == math.inf else low + part * (high - low), high == math.inf)
                    break
                below += counts[low, high]
    got = {(r.edition, r.dimension, r.category): (r.n, r.median_salary, r.open_ended) for r in jobs.salary_report(spark, source).collect()}
    assert got.keys() == expected.keys() and len(got) > 10
    for key, value in got.items():
        assert value == pytest.approx(expected[key])


def test_bands_are_read_strictly_and_open_medians_marked(spark):
    texts = {
        " MENOS DE R$ 1.000 por mês ": (0, 1000), "de R$ 950 a R$ 1.016.001 por mês": (950, 1016001), "Acima de R$ 40.001 por mês": (40001, None),
        "de R$ 1.00 a R$ 2.000 por mês": None, "de R$ 1.000 por mês": None, "Acima de R$ 5 por ano": None, "": None, None: None, "Acima de R$ 5 por mês\n": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "salary_band string")
    got = {r.salary_band: r.band and tuple(r.band) for r in df.select("salary_band", band_limits("salary_band").alias("band")).collect()}
    assert got == texts
    rich = spark.createDataFrame([("e", "Acima de R$ 7 por mês")] * 10, "edition string, salary_band string")
    rich = rich.withColumns({c: F.lit(None).cast("string") for c in ("job_role", "region", "gender")} | {"seniority": F.lit("s")})
    assert [tuple(r) for r in salary_report(rich).collect()] == [("e", "seniority", "s", 10, 7.0, True)]


def test_pay_gap_adds_up(spark, source, people):
    cells = defaultdict(lambda: [0, 0, 0, 0])
    for r in people:
        if r.gender in ("Masculino", "Feminino") and r.job_role is not None and r.seniority is not None:
            high = r.salary_band is not None and ("16.001" in r.salary_band or "acima de" in r.salary_band.lower())
            at = 0 if r.gender == "Masculino" else 1
            cell = cells[r.edition, r.job_role, r.seniority]
            cell[at] += 1
            cell[2 + at] += high
    got = {r.edition: r for r in jobs.pay_gap_decomposition(spark, source).collect()}
    assert set(got) == {e for (e, _, _), c in cells.items() if c[0] and c[1]}
    for edition, r in got.items():
        own = [c for (e, _, _), c in cells.items() if e == edition]
        both = [c for c in own if c[0] and c[1]]
        men, women, men_high, women_high = (sum(c[i] for c in both) for i in range(4))
        mix = sum((m / men - w / women) * (100 * mh / m + 100 * wh / w) / 2 for m, w, mh, wh in both)
        assert (r.men, r.women, r.left_out) == (men, women, sum(c[0] + c[1] for c in own) - men - women)
        assert (r.men_pct, r.women_pct, r.mix_pp) == pytest.approx((100 * men_high / men, 100 * women_high / women, mix))
        assert r.mix_pp + r.within_pp == pytest.approx(r.gap_pp)


def test_changes_follow_the_analyses(spark, source):
    got = {(r.analysis, r.edition, r.category): r for r in jobs.edition_changes(spark, source).collect()}
    expected = set()
    for name in ("seniority_by_edition", "gender_by_edition", "genai_by_edition", "region_by_edition", "work_model_by_edition"):
        rows = {(r.grp, r.category): r for r in getattr(jobs, name)(spark, source).collect()}
        editions = sorted({e for e, _ in rows})
        for before, edition in zip(editions, editions[1:], strict=False):
            for category in {c for _, c in rows}:
                now, then, r = rows[edition, category], rows[before, category], got[name, edition, category]
                expected.add((name, edition, category))
                assert (r.previous_edition, r.pct, r.previous_pct) == (before, pytest.approx(now.pct), pytest.approx(then.pct))
                sizes = [next(100 * x.n / x.pct for (e, _), x in rows.items() if e == g and x.n) for g in (edition, before)]
                error = 1.96 * math.sqrt(sum(x.pct * (100 - x.pct) / n for x, n in zip((now, then), sizes, strict=True)))
                assert (r.low_pp, r.high_pp) == pytest.approx((r.delta_pp - error, r.delta_pp + error))
                assert r.changed == (abs(r.delta_pp) > error)
    assert set(got) == expected


def test_microdata_hides_everybody_in_a_group(spark, source):
    waiting = [r.asDict() for r in Q.dedupe_respondents(spark, source).collect()]
    expected: Counter = Counter()
    for r in waiting:
        r["age_decade"] = None if r["age"] is None else r["age"] // 10 * 10
    for wider in (None, "state", "region"):
        for r in waiting:
            if wider:
                r[wider] = None
        sizes = Counter(tuple(r[c] for c in microdata.IDENTIFYING) for r in waiting)
        large = [r for r in waiting if sizes[tuple(r[c] for c in microdata.IDENTIFYING)] >= 5]
        expected.update(tuple(r[c] for c in microdata.MICRODATA_SCHEMA.names) for r in large)
        waiting = [r for r in waiting if sizes[tuple(r[c] for c in microdata.IDENTIFYING)] < 5]
    got = jobs.public_microdata(spark, source)
    assert Counter(tuple(r) for r in got.collect()) == expected and waiting
    assert microdata.small_groups(got).count() == 0


def test_unsafe_microdata_is_not_published(spark, source, scratch):
    table = VersionedTable(spark, f"{scratch}/unsafe/{source.rsplit('/', 1)[-1]}")
    safe = microdata.release_microdata(Q.dedupe_respondents(spark, source))
    microdata.publish_microdata(table, safe)
    published = table.latest()
    with pytest.raises(ValueError, match="not published"):
        microdata.publish_microdata(table, safe.union(safe.limit(1).withColumn("region", F.lit("made up"))))
    assert table.latest() == published


def test_most_proposed_columns_are_right(spark, source):
    rows = jobs.suggest_column_map(spark, source).collect()
    assert sum(r.correct for r in rows) >= 0.8 * len(rows)
    proposed = [(r.edition, r.proposed_column) for r in rows if r.proposed_column]
    assert len(proposed) == len(set(proposed))
