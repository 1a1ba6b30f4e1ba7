"""Pulse analyses against brute-force versions on small made-up logs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from surveylake.plans import pulse as P
from surveylake.streaming.answer_log import ANSWER_EVENT_SCHEMA

T0 = dt.datetime(2026, 11, 1, 0, 0, 0)


def _brute_sessions(events, gap):
    out = []
    by_token = {}
    for token, ts, action in events:
        by_token.setdefault(token, []).append((ts, action))
    for token, items in by_token.items():
        items.sort()
        current = [items[0]]
        for ts, action in items[1:]:
            if (ts - current[-1][0]).total_seconds() <= gap:
                current.append((ts, action))
            else:
                out.append(_summary(token, current))
                current = [(ts, action)]
        out.append(_summary(token, current))
    return sorted(out)


def _summary(token, items):
    return (token, items[0][0], items[-1][0], len(items), any(a == "submit" for _, a in items))


def _frame(spark, events):
    # Made-up log rows: only the columns sessionisation reads carry values.
    rows = [(i, tok, action, None, 0, None, ts, ts, ("web", "1")) for i, (tok, ts, action) in enumerate(events)]
    return spark.createDataFrame(rows, ANSWER_EVENT_SCHEMA)


def test_gap_of_exactly_the_limit_stays_in_the_session(spark):
    events = [
        ("a", T0, "start"),
        ("a", T0 + dt.timedelta(minutes=30), "answer"),
        ("a", T0 + dt.timedelta(minutes=60, microseconds=1), "answer"),
        ("a", T0 + dt.timedelta(minutes=90, microseconds=1), "submit"),
        ("b", T0 + dt.timedelta(hours=5), "start"),
    ]
    got = sorted(tuple(r) for r in P.sessions(_frame(spark, events), slice_seconds=600).collect())
    assert got == _brute_sessions(events, 1800)
    assert [r[3] for r in got] == [2, 2, 1]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "c"]),
            st.integers(min_value=0, max_value=6 * 3600),
            st.sampled_from(["start", "answer", "submit"]),
        ),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([300, 1800, 7200]),
)
def test_sessions_match_brute_force(spark, raw, slice_seconds):
    events = [(tok, T0 + dt.timedelta(seconds=sec), action) for tok, sec, action in raw]
    got = sorted(tuple(r) for r in P.sessions(_frame(spark, events), slice_seconds=slice_seconds).collect())
    assert got == _brute_sessions(events, 1800)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b"]),
            st.integers(min_value=0, max_value=3 * 3600),
            st.sampled_from(["start", "answer", "answer"]),
            st.sampled_from(["1.a", "1.b"]),
        ),
        min_size=1,
        max_size=40,
        unique_by=lambda t: (t[0], t[1]),
    ),
    st.sampled_from([600, 3600]),
)
def test_answer_latency_matches_brute_force(spark, raw, slice_seconds):
    # Made-up log rows with distinct times per respondent.
    rows = [
        (i, tok, action, code if action == "answer" else None, 1, "x", T0 + dt.timedelta(seconds=sec),
         T0 + dt.timedelta(seconds=sec), ("web", "1"))
        for i, (tok, sec, action, code) in enumerate(raw)
    ]
    df = spark.createDataFrame(rows, ANSWER_EVENT_SCHEMA)
    got = {r.question_code: (r.answers, r.median_seconds) for r in P.answer_latency(df, slice_seconds=slice_seconds).collect()}
    gaps = {}
    by_token = {}
    for r in rows:
        by_token.setdefault(r[1], []).append((r[6], r[2], r[3]))
    for items in by_token.values():
        items.sort()
        for (t_prev, _, _), (t, action, code) in zip(items, items[1:]):
            if action == "answer":
                gaps.setdefault(code, []).append((t - t_prev).total_seconds())
    assert set(got) == set(gaps)
    for code, values in gaps.items():
        values.sort()
        assert got[code][0] == len(values)
        median = got[code][1]
        below = sum(v < median for v in values)
        at_most = sum(v <= median for v in values)
        assert median in values and below <= 0.5 * len(values) <= at_most + 1
