"""The answer-log streams: validation, resent copies, restarts and current answers.

All events below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from surveylake.sources.tables import read_table
from surveylake.streaming import answer_log as AL

T0 = dt.datetime(2026, 10, 8, 12, 0, 0)


def _event(eid, token, action, code, rev, answer, minutes, late_hours=0, device="web"):
    answered = T0 + dt.timedelta(minutes=minutes)
    received = answered + dt.timedelta(hours=late_hours, seconds=1)
    return (eid, token, action, code, rev, answer, answered, received, (device, "1.0"))


FIRST = [
    _event(1, "t1", "start", None, 0, None, 0),
    _event(2, "t1", "answer", "1.a", 1, "30", 1),
    _event(3, "t1", "answer", "1.a", 2, "31", 2),
    _event(4, "t1", "answer", "1.b", 1, "Masculino", 3),
    _event(5, "t1", "clear", "1.b", 3, None, 5),
    _event(6, "t1", "answer", "9.z", 1, "x", 6),
    _event(7, "t1", "answer", "1.a", 3, "trinta", 7),
    _event(8, "t2", "answer", "2.g", 1, "N/A", 1),
    _event(9, "t2", "answer", "4.c", 1, None, 2),
]
SECOND = [
    _event(2, "t1", "answer", "1.a", 1, "30", 1),
    _event(10, "t1", "answer", "1.b", 2, "Feminino", 4, late_hours=30),
    _event(11, "t1", "submit", None, 0, None, 8),
    _event(12, "t2", "answer", "2.g", 2, "Pleno", 3),
]


@pytest.fixture(scope="module")
def questions(spark, sf_small):
    return read_table(spark, sf_small, "questions")


def _write(spark, rows, path):
    spark.createDataFrame(rows, AL.ANSWER_EVENT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def test_validation_reasons(spark, questions):
    df = spark.createDataFrame(FIRST, AL.ANSWER_EVENT_SCHEMA)
    got = {r.event_id: r.reason for r in AL.invalid_events(df, AL.question_lookup(questions)).collect()}
    assert got == {6: "unknown_question", 7: "not_a_number", 8: "not_an_option"}


def test_ingest_survives_restart_and_resent_copies(spark, questions, scratch):
    root = f"{scratch}/stream_ingest"
    log = f"{root}/log"
    _write(spark, FIRST, f"{log}/part-1")
    args = (spark, log, questions, f"{root}/valid", f"{root}/quarantine", f"{root}/checkpoint")
    AL.start_ingest(*args).awaitTermination()
    first = {r.event_id for r in spark.read.parquet(f"{root}/valid").collect()}
    assert first == {1, 2, 3, 4, 5, 9}
    _write(spark, SECOND, f"{log}/part-2")
    AL.start_ingest(*args).awaitTermination()
    valid = spark.read.parquet(f"{root}/valid")
    ids = [r.event_id for r in valid.collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 9, 10, 11, 12]
    assert "received_date" in valid.columns
    quarantined = {r.event_id: r.reason for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert quarantined == {6: "unknown_question", 7: "not_a_number", 8: "not_an_option"}


def test_replayed_batch_appends_nothing_twice(spark, questions, scratch):
    root = f"{scratch}/replay"
    batch = spark.createDataFrame(FIRST + SECOND, AL.ANSWER_EVENT_SCHEMA)
    lookup = AL.question_lookup(questions)
    AL.land_batch(spark, batch, lookup, f"{root}/valid", f"{root}/quarantine")
    AL.land_batch(spark, batch, lookup, f"{root}/valid", f"{root}/quarantine")
    assert spark.read.parquet(f"{root}/valid").count() == 9
    assert spark.read.parquet(f"{root}/quarantine").count() == 3


def test_current_answers_ignore_arrival_order(spark, questions, scratch):
    root = f"{scratch}/current"
    log = f"{root}/log"
    _write(spark, FIRST, f"{log}/part-1")
    args = (spark, log, questions, f"{root}/table", f"{root}/checkpoint")
    AL.start_current_answers(*args).awaitTermination()
    _write(spark, SECOND, f"{log}/part-2")
    AL.start_current_answers(*args).awaitTermination()
    streamed = {(r.respondent_token, r.question_code): (r.answer, r.revision)
                for r in AL.read_current_answers(spark, f"{root}/table").collect()}
    expected = {("t1", "1.a"): ("31", 2), ("t2", "2.g"): ("Pleno", 2), ("t2", "4.c"): (None, 1)}
    assert streamed == expected
    events = spark.read.option("recursiveFileLookup", True).parquet(log)
    batch = AL.current_answers(AL.valid_events(events, AL.question_lookup(questions)))
    assert {(r.respondent_token, r.question_code): (r.answer, r.revision) for r in batch.collect()} == expected


def test_late_events_are_kept(spark, questions):
    df = spark.createDataFrame(FIRST + SECOND, AL.ANSWER_EVENT_SCHEMA)
    valid = AL.valid_events(df, AL.question_lookup(questions))
    assert valid.where(F.col("event_id") == 10).count() == 1


def test_empty_log_lands_empty_tables(spark, questions, scratch):
    root = f"{scratch}/empty_log"
    _write(spark, [], f"{root}/log/part-0")
    AL.start_ingest(spark, f"{root}/log", questions, f"{root}/valid", f"{root}/quarantine", f"{root}/cp1").awaitTermination()
    AL.start_current_answers(spark, f"{root}/log", questions, f"{root}/current", f"{root}/cp2").awaitTermination()
    assert AL.read_landed(spark, f"{root}/valid").count() == 0
    assert AL.read_landed(spark, f"{root}/valid").columns == list(AL.EVENT_COLUMNS)
    assert AL.read_current_answers(spark, f"{root}/current").count() == 0


def test_new_events_are_dealt_out_once(spark):
    batch = spark.createDataFrame(FIRST + FIRST + SECOND, AL.ANSWER_EVENT_SCHEMA)
    batch = batch.withColumn(AL.RECEIVED_DATE, AL.received_date(F.col("received_at")))
    landed = batch.where(F.col("event_id").isin(1, 10)).select("event_id", AL.RECEIVED_DATE)
    for known, expected in ((None, range(1, 13)), (landed, [2, 3, 4, 5, 6, 7, 8, 9, 11, 12])):
        new = AL.new_events(batch, known)
        assert new._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
        assert sorted(r.event_id for r in new.collect()) == list(expected)
        assert new.subtract(batch).count() == 0
