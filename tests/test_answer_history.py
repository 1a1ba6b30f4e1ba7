"""Current answers and their history: any arrival order, stops halfway, and results as of any time."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from surveylake.plans import jobs
from surveylake.plans import pulse as P
from surveylake.sources.tables import read_table
from surveylake.sources.versions import VersionedTable
from surveylake.streaming import answer_log as AL
from surveylake.streaming import merged
from tests.compare import spark_rows

CURRENT = ["respondent_token", "question_code", "answer", "revision"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    questions = read_table(spark, root, "questions")
    events = read_table(spark, root, "answer_events", AL.ANSWER_EVENT_SCHEMA)
    valid = AL.valid_events(events, AL.question_lookup(questions)).where(F.col("action").isin("answer", "clear"))
    return root, questions, valid


def _expected(rows: list) -> Counter:
    """Goes through each key's events in the order of arrival."""
    by_key, out = defaultdict(list), Counter()
    for r in rows:
        by_key[r.respondent_token, r.question_code].append(r)
    for events in by_key.values():
        spans, best = [], None
        for at in sorted({e.received_at for e in events}):
            now = max((e for e in events if e.received_at <= at), key=lambda e: (e.revision, e.received_at, e.event_id))
            if now is not best:
                if spans:
                    spans[-1][-1] = at
                spans.append([now, at, None])
                best = now
        out.update((e.event_id, *e[1:2], e.question_code, e.answer, e.revision, start, end) for e, start, end in spans if e.action == "answer")
    return out


def test_history_matches_the_log_played_back(spark, log):
    root, _, valid = log
    got = jobs.answer_history(spark, root)
    assert spark_rows(got) == _expected(valid.collect())
    # Running the stream again reads nothing new and changes nothing.
    assert spark_rows(jobs.answer_history(spark, root)) == spark_rows(got)


def test_batches_in_any_order_give_the_same(spark, log, scratch, monkeypatch):
    monkeypatch.setattr(merged, "RUNS", 2)
    root, _, valid = log
    name = root.rsplit("/", 1)[-1]
    history, current = AL.history_table(spark, f"{scratch}/any/{name}/h"), AL.current_table(spark, f"{scratch}/any/{name}/c")
    parts = valid.withColumn("part", F.pmod(F.xxhash64("event_id"), F.lit(5))).persist()
    for k in (3, 0, 4, 0, 1, 2):
        batch = parts.where(F.col("part") == k).drop("part")
        history.merge(batch)
        current.merge(batch)
    assert len(VersionedTable(spark, history.root).latest().parts) <= 3
    assert spark_rows(AL.answer_spans(history.read())) == spark_rows(AL.answer_spans(AL.leading_events(valid)))
    assert spark_rows(AL.read_current_answers(spark, current.root)) == spark_rows(AL.current_answers(valid))
    times = [r[0] for r in valid.select("received_at").sample(0.02, 1).limit(3).collect()]
    for t in times:
        spans = AL.answer_spans(history.read())
        then = spans.where((F.col("valid_from") <= F.lit(t)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(t))))
        assert spark_rows(then.select(CURRENT)) == spark_rows(AL.current_answers(valid.where(F.col("received_at") <= F.lit(t))).select(CURRENT))


@pytest.mark.parametrize("at_write", [True, False])
def test_a_stopped_merge_loses_nothing(spark, log, scratch, monkeypatch, at_write):
    root, _, valid = log
    table = AL.current_table(spark, f"{scratch}/stopped/{at_write}/{root.rsplit('/', 1)[-1]}")
    first, second = (valid.where(F.pmod("event_id", F.lit(2)) == k) for k in (0, 1))
    table.merge(first)
    before = spark_rows(table.read())

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "new_folder" if at_write else "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            table.merge(second)
    assert spark_rows(table.read()) == before
    # The stream hands the batch over again, here even twice.
    table.merge(second)
    table.merge(second)
    assert spark_rows(table.read()) == spark_rows(AL.answer_candidates(valid).select(table.schema.names))


def test_results_over_time_end_with_the_current_ones(spark, log):
    root, questions, valid = log
    got = jobs.pulse_results_over_time(spark, root).persist()
    last = got.agg(F.max("day")).first()[0]
    now = got.where(F.col("day") == F.lit(last)).select("question_code", "choice", "respondents")
    assert spark_rows(now) == spark_rows(P.answer_counts(AL.current_answers(valid), questions))
    day = last - dt.timedelta(days=20)
    then = AL.current_answers(valid.where(AL.received_date(F.col("received_at")) <= F.lit(day)))
    answered = {r.question_code: r["count"] for r in then.where("answer is not null").groupBy("question_code").count().collect()}
    expected = {(r.question_code, r.choice): (r.respondents, round(100 * r.respondents / answered[r.question_code], 9)) for r in P.answer_counts(then, questions).collect()}
    rows = got.where(F.col("day") == F.lit(day)).collect()
    if rows:
        assert {(r.question_code, r.choice): (r.respondents, round(r.pct, 9)) for r in rows} == expected


def test_events_are_dealt_out_by_key_once(spark, log):
    _, _, valid = log
    events = spark.createDataFrame(valid.limit(100).collect(), AL.ANSWER_EVENT_SCHEMA)
    spans = AL.answer_spans(AL.leading_events(events))
    assert spans._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    # Resent copies change nothing.
    assert spark_rows(AL.answer_spans(AL.leading_events(events.union(events)))) == spark_rows(spans)
