"""The pulse edition's live answer log.

Events arrive as files of the collection app's log. Resent events are exact
copies of earlier ones (same ``event_id``), devices' clocks can be off and
events can arrive days late; nothing is dropped for lateness.

Three streaming jobs keep tables up to date:

* ``start_ingest``: validates every micro-batch, quarantines invalid events
  with their reason and appends the valid ones to a table partitioned by
  received date.
* ``start_current_answers``: merges each micro-batch's answers and clears
  into a table of current answers keyed by respondent and question.
* ``start_answer_history``: does the same with every answer that was ever
  current, so that results as of any time can be had.

All sinks are idempotent (``foreachBatch`` that appends only new event
ids, or a merge per key), so a micro-batch replayed after a failure
neither loses nor repeats events, and the stream checkpoint makes a restart
resume where it stopped. The same per-batch logic is exposed for batch use
(``dedupe_events``, ``validate_events``, ``current_answers``), so the
analyses over the log read exactly what the streams would land.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from surveylake.streaming.merged import MergedTable

ANSWER_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("respondent_token", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("question_code", T.StringType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("answer", T.StringType()),
        T.StructField("answered_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField(
            "client",
            T.StructType([T.StructField("device", T.StringType()), T.StructField("app_version", T.StringType())]),
        ),
    ]
)
EVENT_COLUMNS = tuple(f.name for f in ANSWER_EVENT_SCHEMA.fields)

# Actions of the log.
START, ANSWER, CLEAR, SUBMIT = "start", "answer", "clear", "submit"

# Rejection reasons of invalid events.
UNKNOWN_QUESTION = "unknown_question"
NOT_AN_OPTION = "not_an_option"
NOT_A_NUMBER = "not_a_number"

# A valid answer to a number question is one to three ASCII digits.
NUMBER_ANSWER_PATTERN = r"^[0-9]{1,3}\z"

RECEIVED_DATE = "received_date"


def received_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id (resent copies are exact, so any copy will do)."""
    return events.dropDuplicates(["event_id"])


def question_lookup(questions: DataFrame) -> DataFrame:
    """The questionnaire columns that validation needs."""
    return questions.select(
        F.col("question_code").alias("_q_code"),
        F.col("kind").alias("_q_kind"),
        F.col("options").alias("_q_options"),
        F.col("position").alias("_q_position"),
    )


def validate_events(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """``events`` with a ``reason`` column: null for a valid event, else why it is rejected.

    An answer or clear naming no known question is 'unknown_question'; an
    answer outside a single-choice question's options is 'not_an_option';
    an answer to a number question that is not one to three digits is
    'not_a_number'. Skipped (null) answers and every start and submit are valid.
    """
    joined = events.join(lookup, events["question_code"] == lookup["_q_code"], "left")
    action, answer, kind = F.col("action"), F.col("answer"), F.col("_q_kind")
    reason = (
        F.when(action.isin(ANSWER, CLEAR) & F.col("_q_code").isNull(), F.lit(UNKNOWN_QUESTION))
        .when(
            (action == ANSWER) & answer.isNotNull() & (kind == "single")
            & ~F.coalesce(F.array_contains(F.col("_q_options"), answer), F.lit(False)),
            F.lit(NOT_AN_OPTION),
        )
        .when(
            (action == ANSWER) & answer.isNotNull() & (kind == "number") & ~answer.rlike(NUMBER_ANSWER_PATTERN),
            F.lit(NOT_A_NUMBER),
        )
    )
    return joined.select(*[F.col(c) for c in events.columns], reason.alias("reason"))


def valid_events(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every valid event once, with its columns unchanged."""
    v = validate_events(dedupe_events(events), lookup)
    return v.where(F.col("reason").isNull()).drop("reason")


def invalid_events(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every invalid event once: id, respondent, question, answer and reason."""
    v = validate_events(dedupe_events(events), lookup)
    return v.where(F.col("reason").isNotNull()).select(
        "event_id", "respondent_token", "question_code", "answer", "reason"
    )


# --- current answers -------------------------------------------------------

# Field order decides which event wins: highest revision, then later
# arrival, then higher event id.
_WINNER_FIELDS = ("revision", "received_at", "event_id", "action", "answer", "answered_at")


def _winner(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + f).alias(f) for f in _WINNER_FIELDS])


def answer_candidates(valid: DataFrame) -> DataFrame:
    """Per (respondent, question) the winning answer or clear among ``valid`` events."""
    rows = valid.where(F.col("action").isin(ANSWER, CLEAR))
    return rows.groupBy("respondent_token", "question_code").agg(F.max(_winner()).alias("_w")).select(
        "respondent_token", "question_code", *[F.col(f"_w.{f}").alias(f) for f in _WINNER_FIELDS]
    )


def current_answers(valid: DataFrame) -> DataFrame:
    """The current answer of every respondent to every question (a clear removes it).

    The winner is a ``max`` over a struct, so it is a partial+final aggregate
    whatever the arrival order.
    """
    return answer_candidates(valid).where(F.col("action") == ANSWER).select(
        "respondent_token", "question_code", "answer", "revision", "answered_at"
    )


# --- streaming jobs --------------------------------------------------------


def read_log_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """The answer log as a stream of Parquet files under ``folder`` (subfolders
    included) whose names match ``file_glob``, with the declared schema."""
    return (
        spark.readStream.schema(ANSWER_EVENT_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", 64)
        .parquet(folder)
    )


def _read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    With ``schema`` no file footer is read to infer it."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


# Beyond this many received dates in one micro-batch the landed table is
# checked without a partition filter (still exact, only slower).
MAX_PRUNED_DATES = 10_000


def _partition_values(rows: DataFrame, column: str, limit: int) -> list | None:
    """The distinct values of a partition column in ``rows``, or None when
    there are more than ``limit`` (the list becomes a partition filter)."""
    values = [r[0] for r in rows.select(column).distinct().limit(limit + 1).collect()]
    return values if len(values) <= limit else None


def new_events(rows: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Each event of ``rows`` once, without those among ``landed`` (event id and received date).

    The rows move between machines once. Dealt out by ranges of received date
    and event id, together with the landed ids, all copies of an event meet in
    one task; each task holds few dates (few files per partition when written),
    and a date that holds a large share of the rows lies in several.
    """
    both = rows.withColumn("_landed", F.lit(False))
    if landed is not None:
        both = both.unionByName(landed.withColumn("_landed", F.lit(True)), allowMissingColumns=True)
    copies = Window.partitionBy(RECEIVED_DATE, "event_id").orderBy(F.desc("_landed"))
    numbered = both.repartitionByRange(RECEIVED_DATE, "event_id").withColumn("_copy", F.row_number().over(copies))
    return numbered.where((F.col("_copy") == 1) & ~F.col("_landed")).select(*rows.columns)


def _append_new(spark: SparkSession, rows: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Append each event of ``rows`` once, unless it is in the table at ``path`` already.

    Resent copies carry the same received time, so only the received-date
    partitions present in ``rows`` are read for the check: the batch's
    distinct dates (a handful of calendar days) become a partition filter on
    the landed table.
    """
    key_schema = T.StructType([T.StructField("event_id", T.LongType()), T.StructField(RECEIVED_DATE, T.DateType())])
    landed = _read_if_exists(spark, path, key_schema)
    if landed is not None:
        dates = _partition_values(rows, RECEIVED_DATE, MAX_PRUNED_DATES)
        if dates is not None:
            landed = landed.where(F.col(RECEIVED_DATE).isin(dates))
    out = new_events(rows.select(*columns, RECEIVED_DATE), landed)
    out.write.mode("append").partitionBy(RECEIVED_DATE).parquet(path)


def land_batch(
    spark: SparkSession,
    batch: DataFrame,
    lookup: DataFrame,
    valid_path: str,
    quarantine_path: str,
) -> None:
    """Validate one micro-batch and append it: valid events to ``valid_path``,
    invalid ones with their reason to ``quarantine_path``. Resent copies and a
    replayed batch append nothing twice.

    The batch's files are read for each table: that costs less than keeping
    the checked events, which may not fit in memory."""
    checked = validate_events(batch, lookup).withColumn(RECEIVED_DATE, received_date(F.col("received_at")))
    _append_new(spark, checked.where(F.col("reason").isNull()), valid_path, EVENT_COLUMNS)
    _append_new(spark, checked.where(F.col("reason").isNotNull()), quarantine_path, EVENT_COLUMNS + ("reason",))


def start_ingest(
    spark: SparkSession,
    log_folder: str,
    questions: DataFrame,
    valid_path: str,
    quarantine_path: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
):
    """Start the landing stream; returns the running ``StreamingQuery``.

    With ``available_now`` the stream processes what is there and stops;
    otherwise it keeps watching ``log_folder`` for new files.
    """
    lookup = question_lookup(questions)
    writer = (
        read_log_stream(spark, log_folder, file_glob)
        .writeStream.foreachBatch(lambda df, _id: land_batch(spark, df, lookup, valid_path, quarantine_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# An answer or clear with what decides between it and others of its respondent and question.
CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("respondent_token", T.StringType()),
        T.StructField("question_code", T.StringType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("answer", T.StringType()),
        T.StructField("answered_at", T.TimestampType()),
    ]
)


def current_table(spark: SparkSession, path: str) -> MergedTable:
    """The table of winning events at ``path``. Clears are kept in it, so that a
    lower revision arriving later cannot bring a cleared answer back."""
    return MergedTable(spark, path, CANDIDATE_SCHEMA, answer_candidates)


def history_table(spark: SparkSession, path: str) -> MergedTable:
    """The table at ``path`` of all events that were current at some time."""
    return MergedTable(spark, path, CANDIDATE_SCHEMA, leading_events)


def _start_merging(table: MergedTable, log_folder: str, questions: DataFrame, checkpoint: str, file_glob: str, available_now: bool):
    lookup = question_lookup(questions)

    def merge(batch: DataFrame, _id: int) -> None:
        # The table keeps one event per moment or key, so resent copies fall together there.
        table.merge(validate_events(batch, lookup).where(F.col("reason").isNull()))

    writer = read_log_stream(table.spark, log_folder, file_glob).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_current_answers(
    spark: SparkSession,
    log_folder: str,
    questions: DataFrame,
    path: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
):
    """Start the stream that keeps the current-answers table at ``path`` merged."""
    return _start_merging(current_table(spark, path), log_folder, questions, checkpoint, file_glob, available_now)


def read_current_answers(spark: SparkSession, path: str) -> DataFrame:
    """The current answers kept by ``start_current_answers`` (cleared keys left
    out); empty when the log has held no answer yet."""
    return current_table(spark, path).read().where(F.col("action") == ANSWER).select(
        "respondent_token", "question_code", "answer", "revision", "answered_at"
    )


# --- history ---------------------------------------------------------------


def leading_events(events: DataFrame) -> DataFrame:
    """The answers and clears that were their respondent's and question's current one at some time.

    An event leads if it wins against all that were received before or with it.
    An event that does not can never lead again, however many arrive late, so it
    need not be kept.
    """
    key = ["respondent_token", "question_code"]
    rows = events.where(F.col("action").isin(ANSWER, CLEAR)).select(*key, *_WINNER_FIELDS)
    # Dealt out by key once, for both steps below and for what follows them.
    rows = rows.repartition(*key)
    # Of events received at the same moment only the winner was ever current.
    rows = rows.groupBy(*key, F.col("received_at").alias("_at")).agg(F.max(_winner()).alias("_w"))
    earlier = Window.partitionBy(*key).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_highest", F.max("_w.revision").over(earlier))
    rows = rows.where(F.col("_highest").isNull() | (F.col("_w.revision") >= F.col("_highest")))
    return rows.select(*key, *[F.col(f"_w.{f}").alias(f) for f in _WINNER_FIELDS])


def answer_spans(leading: DataFrame) -> DataFrame:
    """Each answer among ``leading`` events with the time from which and up to which it was current.

    ``valid_to`` is null for the answers that still are. A clear has no row but ends the answer before it.
    """
    later = Window.partitionBy("respondent_token", "question_code").orderBy("received_at")
    ended = leading.withColumn("valid_to", F.lead("received_at").over(later)).where(F.col("action") == ANSWER)
    return ended.select(
        "event_id", "respondent_token", "question_code", "answer", "revision", F.col("received_at").alias("valid_from"), "valid_to"
    )


def start_answer_history(
    spark: SparkSession,
    log_folder: str,
    questions: DataFrame,
    path: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
):
    """Start the stream that keeps the history table at ``path``."""
    return _start_merging(history_table(spark, path), log_folder, questions, checkpoint, file_glob, available_now)


def read_answer_history(spark: SparkSession, path: str) -> DataFrame:
    """The spans of all answers kept by ``start_answer_history``; empty when the log has held no answer yet."""
    return answer_spans(history_table(spark, path).read())


LANDED_SCHEMA = T.StructType(ANSWER_EVENT_SCHEMA.fields + [T.StructField(RECEIVED_DATE, T.DateType())])


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The valid events landed by ``start_ingest``, with their original columns;
    empty when nothing has been landed yet."""
    landed = _read_if_exists(spark, path, LANDED_SCHEMA)
    if landed is None:
        landed = spark.createDataFrame([], LANDED_SCHEMA)
    return landed.select(*EVENT_COLUMNS)
