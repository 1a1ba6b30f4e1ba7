"""Analyses of the pulse edition's answer log.

They read the deduplicated valid events (as the landing stream keeps them)
or the current answers (as the merge stream keeps them). Distinct counts of
respondents are computed in two steps -- first one row per (group,
respondent), then a count -- so a respondent or a group holding a large share
of the events is reduced inside each task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.text import is_filled
from surveylake.functions.time import hour_of, seconds_between
from surveylake.operators.choices import distinct_choices
from surveylake.operators.rank import top_k
from surveylake.plans.analyses import latest
from surveylake.streaming.answer_log import ANSWER, START, SUBMIT, dedupe_events, received_date

PULSE_EDITION = "pulse_2026"

# Respondents who finish faster than this many seconds are flagged.
SPEEDER_SECONDS = 90.0

# A respondent's events more than this far apart start a new session; events
# are first sessionised within time slices of this length.
SESSION_GAP_SECONDS = 30 * 60
SESSION_SLICE_SECONDS = 6 * 3600

# Events arriving this many seconds after they were answered are late.
LATE_SECONDS = 3600.0

LANGUAGES_QUESTION = "4.c"
SENIORITY_QUESTION = "2.g"


def question_column(code: str) -> str:
    """Column name of a question in the wide export: 'q' plus the code without dots."""
    return "q" + code.replace(".", "")


def respondent_status(valid: DataFrame) -> DataFrame:
    """Per respondent: earliest start, latest submit, and whether each happened."""
    action = F.col("action")
    return valid.groupBy("respondent_token").agg(
        F.min(F.when(action == START, F.col("answered_at"))).alias("started_at"),
        F.max(F.when(action == SUBMIT, F.col("answered_at"))).alias("submitted_at"),
        F.max(action == START).alias("has_start"),
        F.max(action == SUBMIT).alias("submitted"),
    )


def wide_responses(valid: DataFrame, current: DataFrame, question_codes: list[str]) -> DataFrame:
    """One row per respondent with a valid event: started_at, submitted and one
    column per question holding the current answer (null when none or skipped).

    Each question column is a conditional ``max`` over the respondent's current
    answers (one per question), so the pivot is a single aggregate and needs
    no job to discover the questions.
    """
    answers = current.groupBy("respondent_token").agg(
        *[
            F.max(F.when(F.col("question_code") == F.lit(code), F.col("answer"))).alias(question_column(code))
            for code in question_codes
        ]
    )
    status = respondent_status(valid).select("respondent_token", "started_at", F.col("submitted"))
    out = status.join(answers, "respondent_token", "left")
    return out.select(
        "respondent_token",
        "started_at",
        F.coalesce(F.col("submitted"), F.lit(False)).alias("submitted"),
        *[question_column(c) for c in question_codes],
    )


def pulse_as_unified(wide: DataFrame) -> DataFrame:
    """Submitted pulse respondents in the unified schema, as edition 'pulse_2026'."""
    def q(code: str) -> F.Column:
        return F.col(question_column(code))

    age = F.when(q("1.a").rlike(r"^[0-9]{1,3}\z"), q("1.a").cast("int"))
    null = F.lit(None).cast("string")
    return wide.where(F.col("submitted")).select(
        F.col("respondent_token").alias("respondent_id"),
        age.alias("age"),
        q("1.b").alias("gender"),
        null.alias("ethnicity"),
        q("1.i").alias("state"),
        null.alias("region"),
        null.alias("education"),
        q("2.f").alias("job_role"),
        q("2.g").alias("seniority"),
        q("2.h").alias("salary_band"),
        q("2.q").alias("work_model"),
        q("4.j").alias("genai_usage"),
        q("4.c").alias("languages"),
        q("4.e").alias("clouds"),
        F.lit(PULSE_EDITION).alias("edition"),
    )


def completion_funnel(valid: DataFrame, questions: DataFrame) -> DataFrame:
    """Per question: respondents who answered it, respondents who started, and the ratio."""
    started = valid.where(F.col("action") == START).select("respondent_token").distinct().agg(F.count(F.lit(1))).scalar()
    per_question = (
        valid.where(F.col("action") == ANSWER)
        .select("question_code", "respondent_token")
        .distinct()
        .groupBy("question_code")
        .agg(F.count(F.lit(1)).alias("reached"))
    )
    out = questions.select("question_code", "position").join(per_question, "question_code", "left")
    reached = F.coalesce(F.col("reached"), F.lit(0)).cast("bigint")
    return out.select(
        "question_code",
        "position",
        reached.alias("reached"),
        started.cast("bigint").alias("started"),
        F.when(started > 0, F.lit(100.0) * reached / started).alias("pct"),
    )


def dropoff(valid: DataFrame, questions: DataFrame) -> DataFrame:
    """Respondents who started and never submitted, by the furthest question they answered."""
    positions = questions.select("question_code", "position")
    furthest = (
        valid.where(F.col("action") == ANSWER)
        .join(positions, "question_code")
        .groupBy("respondent_token")
        .agg(F.max(F.struct("position", "question_code")).alias("_last"))
    )
    dropouts = respondent_status(valid).where(F.col("has_start") & ~F.col("submitted"))
    joined = dropouts.join(furthest, "respondent_token", "left")
    return joined.groupBy(
        F.col("_last.question_code").alias("last_question"), F.col("_last.position").alias("position")
    ).agg(F.count(F.lit(1)).alias("respondents"))


def hourly_activity(valid: DataFrame) -> DataFrame:
    """Per UTC hour of answering: events, starts, submits and distinct respondents."""
    per_respondent = valid.groupBy(hour_of(F.col("answered_at")).alias("hour"), "respondent_token").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count_if(F.col("action") == START).alias("_starts"),
        F.count_if(F.col("action") == SUBMIT).alias("_submits"),
    )
    return per_respondent.groupBy("hour").agg(
        F.sum("_events").alias("events"),
        F.sum("_starts").alias("starts"),
        F.sum("_submits").alias("submits"),
        F.count(F.lit(1)).alias("respondents"),
    )


def sessions(valid: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, slice_seconds: int = SESSION_SLICE_SECONDS) -> DataFrame:
    """Each respondent's activity split where events are more than ``gap_seconds`` apart.

    Two steps, so that a respondent with a very large share of the log is
    not sessionised in one task:

    1. events are cut into fixed time slices per respondent and sessionised
       within each slice (windows that touch are merged, so events exactly
       ``gap_seconds`` apart stay together);
    2. the partial sessions -- at most a few per respondent and slice -- are
       ordered per respondent and joined where the next one starts within
       the gap of the latest end so far.
    """
    window = F.session_window(F.col("answered_at"), f"{int(gap_seconds)} seconds")
    slice_id = F.floor(F.unix_seconds(F.col("answered_at")) / F.lit(int(slice_seconds)))
    partial = valid.groupBy("respondent_token", slice_id.alias("_slice"), window.alias("_s")).agg(
        F.min("answered_at").alias("_start"),
        F.max("answered_at").alias("_end"),
        F.count(F.lit(1)).alias("_events"),
        F.max(F.col("action") == SUBMIT).alias("_submitted"),
    )
    w = Window.partitionBy("respondent_token").orderBy("_start", "_end")
    latest_end = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = latest_end.isNull() | (seconds_between(F.col("_start"), latest_end) > F.lit(float(gap_seconds)))
    numbered = partial.withColumn("_new", starts_new.cast("int")).withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("respondent_token", "_session").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_events").alias("events"),
        F.max("_submitted").alias("submitted"),
    ).drop("_session")


def time_to_complete(valid: DataFrame) -> DataFrame:
    """Seconds from a respondent's earliest start to their latest submit."""
    s = respondent_status(valid).where(F.col("started_at").isNotNull() & F.col("submitted_at").isNotNull())
    return s.select(
        "respondent_token", "started_at", "submitted_at",
        seconds_between(F.col("submitted_at"), F.col("started_at")).alias("seconds"),
    )


def speeders(valid: DataFrame, threshold: float = SPEEDER_SECONDS) -> DataFrame:
    """Respondents who completed faster than ``threshold`` seconds, with the
    number of questions they answered (non-skipped)."""
    fast = time_to_complete(valid).where(F.col("seconds") < F.lit(threshold))
    answered = (
        valid.where((F.col("action") == ANSWER) & F.col("answer").isNotNull())
        .select("respondent_token", "question_code")
        .distinct()
        .groupBy("respondent_token")
        .agg(F.count(F.lit(1)).alias("answered"))
    )
    return fast.join(answered, "respondent_token", "left").select(
        "respondent_token", "seconds", F.coalesce(F.col("answered"), F.lit(0)).cast("bigint").alias("answered")
    )


def late_events(events: DataFrame, threshold: float = LATE_SECONDS) -> DataFrame:
    """Events (valid or not, once each) received more than ``threshold`` seconds after answering."""
    e = dedupe_events(events).withColumn("lateness_seconds", seconds_between(F.col("received_at"), F.col("answered_at")))
    return e.where(F.col("lateness_seconds") > F.lit(threshold)).select(
        "event_id", "respondent_token", "answered_at", "received_at", "lateness_seconds"
    )


def answer_counts(current: DataFrame, questions: DataFrame) -> DataFrame:
    """Respondents per choice of every single- and multi-choice question, over current answers."""
    kinds = questions.where(F.col("kind").isin("single", "multi")).select("question_code", "kind")
    rows = current.where(F.col("answer").isNotNull()).join(kinds, "question_code")
    choices = F.when(F.col("kind") == "single", F.array(F.col("answer"))).otherwise(distinct_choices("answer"))
    return (
        rows.select("question_code", F.explode(choices).alias("choice"))
        .groupBy("question_code", "choice")
        .agg(F.count(F.lit(1)).alias("respondents"))
    )


def results_over_time(spans: DataFrame, days: list[dt.date], questions: DataFrame) -> DataFrame:
    """Respondents per choice, and their share of those who answered, as of the end of each of ``days``.

    ``spans`` says from when up to when each answer was current. An answer counts
    from the day it came to the day before it was replaced, so only its first and
    last day are added up, and the sums run on over the days.
    """
    lasting = spans.where(F.col("answer").isNotNull()).select(
        "question_code", "answer", received_date(F.col("valid_from")).alias("first"), received_date(F.col("valid_to")).alias("last")
    ).where("last is null or last > first")
    kinds = questions.where(F.col("kind").isin("single", "multi")).select("question_code", "kind")
    choices = F.when(F.col("kind") == "single", F.array(F.col("answer"))).otherwise(distinct_choices("answer"))
    # The null choice counts everybody who answered.
    counted = lasting.join(kinds, "question_code").withColumn("choice", F.explode(F.concat(choices, F.array(F.lit(None).cast("string")))))
    steps = F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("n")), F.struct(F.col("last").alias("day"), F.lit(-1).alias("n")))
    steps = counted.select("question_code", "choice", F.inline(steps)).where("day is not null")
    steps = steps.groupBy("question_code", "choice", "day").agg(F.sum("n").alias("n"))
    by_choice = steps.groupBy("question_code", "choice").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("steps"))
    every = by_choice.select("question_code", "choice", "steps", F.explode(F.array(*[F.lit(d) for d in sorted(days)]).cast("array<date>")).alias("day"))
    so_far = Window.partitionBy("question_code", "choice").orderBy("day")
    sums = every.select("day", "question_code", "choice", F.sum(F.coalesce(F.col("steps")[F.col("day")], F.lit(0))).over(so_far).alias("respondents"))
    answered = F.max(F.when(F.col("choice").isNull(), F.col("respondents"))).over(Window.partitionBy("question_code", "day"))
    return sums.withColumn("pct", F.lit(100.0) * F.col("respondents") / F.nullif(answered, F.lit(0))).where(
        F.col("choice").isNotNull() & (F.col("respondents") > 0)
    )


def answer_revisions(valid: DataFrame) -> DataFrame:
    """Per question: respondents who answered, those who changed their answer, and the share."""
    per_respondent = (
        valid.where(F.col("action") == ANSWER)
        .groupBy("question_code", "respondent_token")
        .agg(F.max("revision").alias("_max_revision"))
    )
    return per_respondent.groupBy("question_code").agg(
        F.count(F.lit(1)).alias("answered"),
        F.count_if(F.col("_max_revision") >= 2).alias("revised"),
    ).withColumn("pct", F.lit(100.0) * F.col("revised") / F.col("answered"))


def top_languages(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` languages chosen by most respondents, over current answers."""
    rows = current.where((F.col("question_code") == LANGUAGES_QUESTION) & F.col("answer").isNotNull())
    counts = (
        rows.select(F.explode(distinct_choices("answer")).alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("respondents"))
    )
    return top_k(counts, "respondents", "label", k=k).select("rank", "label", "respondents")


def device_mix(valid: DataFrame) -> DataFrame:
    """Per device type: respondents, those who submitted from it, and the completion rate."""
    per_respondent = valid.groupBy(F.col("client.device").alias("device"), "respondent_token").agg(
        F.max(F.col("action") == SUBMIT).alias("_submitted")
    )
    return per_respondent.groupBy("device").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count_if(F.col("_submitted")).alias("submitted"),
    ).withColumn("pct", F.lit(100.0) * F.col("submitted") / F.col("respondents"))


def hourly_active_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC arrival hour: exact events and approximate distinct respondents."""
    e = dedupe_events(events)
    return e.groupBy(hour_of(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("respondent_token", rsd).cast("bigint").alias("approx_respondents"),
    )


def arrival_lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact event count and approximate median, 95th and 99th percentile of the arrival lag."""
    lag = seconds_between(F.col("received_at"), F.col("answered_at"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return dedupe_events(events).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def pulse_vs_latest_seniority(valid: DataFrame, current: DataFrame, unified: DataFrame) -> DataFrame:
    """Seniority shares of submitted pulse respondents next to the latest edition's."""
    submitted = respondent_status(valid).where(F.col("submitted")).select("respondent_token")
    pulse = (
        current.where((F.col("question_code") == SENIORITY_QUESTION) & F.col("answer").isNotNull())
        .join(submitted, "respondent_token", "left_semi")
        .groupBy(F.col("answer").alias("level"))
        .agg(F.count(F.lit(1)).alias("_p"))
    )
    survey = latest(unified).where(is_filled("seniority")).groupBy(F.col("seniority").alias("level")).agg(
        F.count(F.lit(1)).alias("_s")
    )
    p_total = pulse.agg(F.sum("_p")).scalar()
    s_total = survey.agg(F.sum("_s")).scalar()
    both = pulse.join(survey, "level", "full")
    pulse_pct = F.coalesce(F.lit(100.0) * F.col("_p") / p_total, F.lit(0.0))
    latest_pct = F.coalesce(F.lit(100.0) * F.col("_s") / s_total, F.lit(0.0))
    return both.select(
        "level", pulse_pct.alias("pulse_pct"), latest_pct.alias("latest_pct"), (pulse_pct - latest_pct).alias("delta_pp")
    )


def answer_latency(valid: DataFrame, slice_seconds: int = SESSION_SLICE_SECONDS, accuracy: int = 10_000) -> DataFrame:
    """Per question: answers that follow an earlier event of the same
    respondent, and the approximate median and 90th percentile of the seconds
    since that previous event (time spent on the question).

    The previous event is found within fixed time slices per respondent, and
    for the first event of a slice from the last event of the respondent's
    latest earlier slice (one row per respondent and slice), so no task ever
    orders all events of one respondent.
    """
    ev = valid.withColumn("_slice", F.floor(F.unix_seconds(F.col("answered_at")) / F.lit(int(slice_seconds))))
    in_slice = Window.partitionBy("respondent_token", "_slice").orderBy("answered_at", "event_id")
    ev = ev.withColumn("_prev", F.lag("answered_at").over(in_slice))
    last_per_slice = ev.groupBy("respondent_token", "_slice").agg(F.max("answered_at").alias("_last"))
    by_slice = Window.partitionBy("respondent_token").orderBy("_slice")
    carried = last_per_slice.select(
        "respondent_token", "_slice", F.lag("_last").over(by_slice).alias("_carried")
    )
    answers = ev.where(F.col("action") == ANSWER).join(carried, ["respondent_token", "_slice"], "left")
    previous = F.coalesce(F.col("_prev"), F.col("_carried"))
    latency = answers.where(previous.isNotNull()).select(
        "question_code", seconds_between(F.col("answered_at"), previous).alias("_seconds")
    )
    q = F.percentile_approx("_seconds", [0.5, 0.9], accuracy)
    return latency.groupBy("question_code").agg(F.count(F.lit(1)).alias("answers"), q.alias("_q")).select(
        "question_code", "answers", F.col("_q")[0].alias("median_seconds"), F.col("_q")[1].alias("p90_seconds")
    )
