"""Runnable jobs over a source folder: each takes ``(spark, source_root)``.

``source_root`` holds the edition exports, the edition manifest and the
column map (and, for the pulse jobs, the answer log and the questionnaire) as
``<name>.parquet``. Jobs that write tables put them under the session's
warehouse folder (see ``surveylake.session``), in a folder of their own that
a rerun replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators.schema import UNIFIED_NAMES
from surveylake.plans import analyses as A
from surveylake.plans import associations as AS
from surveylake.plans import changes as CH
from surveylake.plans import comments as C
from surveylake.plans import curation as CU
from surveylake.plans import drivers as D
from surveylake.plans import estimates as E
from surveylake.plans import quality as Q
from surveylake.plans import report as R
from surveylake.plans import editions as ED
from surveylake.plans import extended as X
from surveylake.plans import mapping as MP
from surveylake.plans import microdata as MD
from surveylake.plans import models as M
from surveylake.plans import pay as PAY
from surveylake.plans import pulse as P
from surveylake.plans import tabulation as TB
from surveylake.plans import typed as TY
from surveylake.plans import unified_table as U
from surveylake.streaming import answer_log as AL
from surveylake.plans.editions import unified_view
from surveylake.session import job_root
from surveylake.sources.catalog import register_partitions
from surveylake.sources.catalog import sql_view as register_view
from surveylake.sources.parquet import parquet_scan, parquet_sink, partitioned_scan, partitioned_sink
from surveylake.sources.versions import VersionedTable
from surveylake.sources.tables import QUESTIONS_SCHEMA, read_column_map, read_table, table_path

# Names of the unified table in the catalog and of the view over the unified
# rows; a view would hide a table of the same name.
UNIFIED_TABLE_NAME = "unified_survey"
UNIFIED_VIEW_NAME = "unified_survey_rows"


def _unified(spark: SparkSession, source_root: str) -> DataFrame:
    return unified_view(spark, source_root)


def top_roles(spark: SparkSession, source_root: str) -> DataFrame:
    """Ten most common job roles of the latest edition."""
    return A.top_roles(_unified(spark, source_root))


def seniority_by_edition(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of the shown seniority levels within each edition."""
    return A.seniority_by_edition(_unified(spark, source_root))


def high_pay_volume(spark: SparkSession, source_root: str) -> DataFrame:
    """Roles with most high-pay respondents in the latest edition."""
    return A.high_pay_volume(_unified(spark, source_root))


def high_pay_rate(spark: SparkSession, source_root: str) -> DataFrame:
    """Roles with the highest high-pay percentage in the latest edition."""
    return A.high_pay_rate(_unified(spark, source_root))


def gender_by_edition(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of women and men within each edition."""
    return A.gender_by_edition(_unified(spark, source_root))


def gender_by_seniority(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of women and men within each seniority level of the latest edition."""
    return A.gender_by_seniority(_unified(spark, source_root))


def top_languages(spark: SparkSession, source_root: str) -> DataFrame:
    """Ten most mentioned languages of the latest edition."""
    return A.top_languages(_unified(spark, source_root))


def top_clouds(spark: SparkSession, source_root: str) -> DataFrame:
    """Ten most mentioned clouds of the latest edition."""
    return A.top_clouds(_unified(spark, source_root))


def genai_by_edition(spark: SparkSession, source_root: str) -> DataFrame:
    """Generative-AI use share within each edition."""
    return A.genai_by_edition(_unified(spark, source_root))


def genai_by_seniority(spark: SparkSession, source_root: str) -> DataFrame:
    """Generative-AI use share within each seniority level of the latest edition."""
    return A.genai_by_seniority(_unified(spark, source_root))


def region_by_edition(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of each region within each edition."""
    return A.region_by_edition(_unified(spark, source_root))


def work_model_by_edition(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of each work model within each edition."""
    return A.work_model_by_edition(_unified(spark, source_root))


def gender_crosstab(spark: SparkSession, source_root: str) -> DataFrame:
    """Women and men per edition as columns."""
    return A.gender_crosstab(_unified(spark, source_root))


def salary_band_share(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of each salary band within each edition."""
    return A.salary_band_share(_unified(spark, source_root))


def high_pay_gap_by_seniority(spark: SparkSession, source_root: str) -> DataFrame:
    """High-pay rate of women and men per seniority level of the latest edition."""
    return A.high_pay_gap_by_seniority(_unified(spark, source_root))


def high_pay_rate_by_region(spark: SparkSession, source_root: str) -> DataFrame:
    """High-pay rate per edition and region."""
    return A.high_pay_rate_by_region(_unified(spark, source_root))


def language_reach(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of respondents naming each language, per edition."""
    return A.language_reach(_unified(spark, source_root))


def top_languages_by_edition(spark: SparkSession, source_root: str) -> DataFrame:
    """Ten most mentioned languages of every edition."""
    return A.top_languages_by_edition(_unified(spark, source_root))


def language_pairs(spark: SparkSession, source_root: str) -> DataFrame:
    """Language pairs most often named together in the latest edition."""
    return A.language_pairs(_unified(spark, source_root))


def cloud_by_role(spark: SparkSession, source_root: str) -> DataFrame:
    """Cloud mix within each job role of the latest edition."""
    return A.cloud_by_role(_unified(spark, source_root))


def genai_by_role(spark: SparkSession, source_root: str) -> DataFrame:
    """Generative-AI adoption per job role of the latest edition."""
    return A.genai_by_role(_unified(spark, source_root))


def work_model_by_seniority(spark: SparkSession, source_root: str) -> DataFrame:
    """Work-model mix within each seniority level of the latest edition."""
    return A.work_model_by_seniority(_unified(spark, source_root))


def seniority_by_region(spark: SparkSession, source_root: str) -> DataFrame:
    """Seniority mix within each region."""
    return A.seniority_by_region(_unified(spark, source_root))


def ethnicity_by_edition(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of each ethnicity answer within each edition."""
    return A.ethnicity_by_edition(_unified(spark, source_root))


def education_by_seniority(spark: SparkSession, source_root: str) -> DataFrame:
    """Education mix within each seniority level of the latest edition."""
    return A.education_by_seniority(_unified(spark, source_root))


def gender_by_seniority_by_edition(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of women and men per seniority level of every edition."""
    return A.gender_by_seniority_by_edition(_unified(spark, source_root))


def seniority_share_change(spark: SparkSession, source_root: str) -> DataFrame:
    """Edition-over-edition change of each seniority level's share."""
    return A.seniority_share_change(_unified(spark, source_root))


def role_rank_by_edition(spark: SparkSession, source_root: str) -> DataFrame:
    """Rank of each role per edition and its move since the previous edition."""
    return A.role_rank_by_edition(_unified(spark, source_root))


def normalized_top_roles(spark: SparkSession, source_root: str) -> DataFrame:
    """Ten most common roles after folding case and outer spaces."""
    return A.normalized_top_roles(_unified(spark, source_root))


def answer_variants(spark: SparkSession, source_root: str) -> DataFrame:
    """Category answers that differ only in case or outer spaces."""
    return A.answer_variants(_unified(spark, source_root))


def respondents_cube(spark: SparkSession, source_root: str) -> DataFrame:
    """Respondents per edition, region and seniority with all subtotals."""
    return A.respondents_cube(_unified(spark, source_root))


# --- landing and harmonising -----------------------------------------------


def ingest_editions(spark: SparkSession, source_root: str) -> DataFrame:
    """Land every manifest edition as a cleaned table; one row per written column."""
    root = job_root(spark, "ingest_editions", source_root)
    return ED.ingest_editions(spark, source_root, f"{root}/cleaned")


def harmonize_editions(spark: SparkSession, source_root: str) -> DataFrame:
    """Bring the stored unified table up to date and return its rows."""
    return U.stored_rows(*U.bring_up_to_date(spark, source_root))


def refresh_one_edition(spark: SparkSession, source_root: str, edition: str = "2024") -> DataFrame:
    """Land one edition again and replace only its part of the unified table."""
    return U.stored_rows(*U.bring_up_to_date(spark, source_root, again=[edition]))


def publish_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish the twelve chart results over the stored unified table."""
    unified = U.stored_rows(*U.bring_up_to_date(spark, source_root))
    return R.publish_report(spark, unified, job_root(spark, "publish_report", source_root) + "/report")


def catalog_table(spark: SparkSession, source_root: str) -> DataFrame:
    """Register the stored unified table by name and count its rows per edition."""
    table, version, editions = U.bring_up_to_date(spark, source_root)
    folders = {e: version.parts[U.edition_part(e)]["folder"] for e in editions}
    named = register_partitions(spark, UNIFIED_TABLE_NAME, table.root, folders)
    return named.groupBy("edition").agg(F.count(F.lit(1)).alias("rows"))


# Example of an exploration query with a CTE over the registered view.
SENIORITY_PER_EDITION_SQL = f"""
WITH answered AS (
  SELECT edition, seniority
  FROM {UNIFIED_VIEW_NAME}
  WHERE seniority IS NOT NULL AND trim(BOTH ' ' FROM seniority) <> ''
)
SELECT edition, seniority, count(*) AS n
FROM answered
GROUP BY edition, seniority
"""


def sql_view(spark: SparkSession, source_root: str, query: str = SENIORITY_PER_EDITION_SQL) -> DataFrame:
    """Expose the unified rows as a SQL view and run an ad-hoc query over it."""
    register_view(unified_view(spark, source_root), UNIFIED_VIEW_NAME)
    return spark.sql(query)


# --- validation and quality ------------------------------------------------


def mapping_coverage(spark: SparkSession, source_root: str) -> DataFrame:
    """Whether each mapped source exists in its cleaned edition and how often it is filled."""
    return Q.mapping_coverage(spark, source_root)


def coerce_numeric(spark: SparkSession, source_root: str) -> DataFrame:
    """The numeric type each text column of the cleaned editions could take."""
    return Q.coerce_numeric(spark, source_root)


def typed_exports(spark: SparkSession, source_root: str) -> DataFrame:
    """Write the cleaned editions and the pulse's answers with numbers as numbers; one row per written column."""
    root = job_root(spark, "typed_exports", source_root)
    parquet_sink(pulse_wide_responses(spark, source_root), f"{root}/pulse")
    tables = ED.cleaned_sources(spark, source_root) | {P.PULSE_EDITION: parquet_scan(spark, f"{root}/pulse")}
    return TY.write_typed(tables, f"{root}/typed")


def respondents_by_edition(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows, distinct ids, shared ids and repeated rows per edition export."""
    return Q.respondents_by_edition(spark, source_root)


def dedupe_respondents(spark: SparkSession, source_root: str) -> DataFrame:
    """One row per edition and respondent (latest submission), written partitioned by edition."""
    path = job_root(spark, "dedupe_respondents", source_root) + "/deduplicated"
    partitioned_sink(Q.dedupe_respondents(spark, source_root), path, "edition")
    return partitioned_scan(spark, path).select(*UNIFIED_NAMES)


def duplicate_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Quarantine the extra copies of repeated export rows and keep one copy in the cleaned tables."""
    root = job_root(spark, "duplicate_rows", source_root)
    for edition, cleaned in ED.cleaned_sources(spark, source_root).items():
        parquet_sink(Q.extra_copies(cleaned), f"{root}/quarantine/{edition}")
        parquet_sink(cleaned.dropDuplicates(), f"{root}/cleaned/{edition}")
    return Q.duplicate_rows(spark, source_root)


def daily_submissions(spark: SparkSession, source_root: str) -> DataFrame:
    """Submissions per edition and calendar day."""
    return Q.daily_submissions(spark, source_root)


def null_profile(spark: SparkSession, source_root: str) -> DataFrame:
    """Missing and blank answers per edition and unified column."""
    return Q.null_profile(_unified(spark, source_root))


def age_outliers(spark: SparkSession, source_root: str) -> DataFrame:
    """Missing and implausible ages per edition; implausible rows go to a quarantine table."""
    unified = _unified(spark, source_root)
    parquet_sink(Q.implausible_ages(unified), job_root(spark, "age_outliers", source_root) + "/quarantine")
    return Q.age_outliers(unified)


def age_profile(spark: SparkSession, source_root: str) -> DataFrame:
    """Count, min, max, mean and median of plausible ages per edition."""
    return Q.age_profile(_unified(spark, source_root))


def state_region_conflicts(spark: SparkSession, source_root: str) -> DataFrame:
    """Answers whose region contradicts the state's majority region."""
    return Q.state_region_conflicts(_unified(spark, source_root))


def impute_region(spark: SparkSession, source_root: str) -> DataFrame:
    """Respondents per edition and region after filling regions from the state."""
    return Q.impute_region(_unified(spark, source_root))


def multi_select_audit(spark: SparkSession, source_root: str) -> DataFrame:
    """Empty pieces, repeated choices and pieces per answer of the multi-select columns."""
    return Q.multi_select_audit(_unified(spark, source_root))


def curate_unified(spark: SparkSession, source_root: str) -> DataFrame:
    """Write one clean row per respondent with one spelling per answer, apart from the unified table."""
    return CU.curate_unified(spark, source_root, job_root(spark, "curate_unified", source_root))


def suggest_column_map(spark: SparkSession, source_root: str) -> DataFrame:
    """The column map proposed for each edition from the one before, for review."""
    return MP.suggest_column_map(spark, source_root)


def public_microdata(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish the answers of all respondents who have enough companions in age, gender, ethnicity and place."""
    released = MD.release_microdata(Q.dedupe_respondents(spark, source_root))
    return MD.publish_microdata(VersionedTable(spark, job_root(spark, "public_microdata", source_root)), released)


def tabulation_book(spark: SparkSession, source_root: str) -> DataFrame:
    """Every answer to every question, in total and by gender, region, job role and seniority."""
    return TB.tabulation_book(ED.cleaned_sources(spark, source_root), read_column_map(spark, source_root))


# --- pay and change --------------------------------------------------------


def salary_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Median monthly salary by role, seniority, region and gender in each edition."""
    return PAY.salary_report(_unified(spark, source_root))


def pay_gap_decomposition(spark: SparkSession, source_root: str) -> DataFrame:
    """How much of the pay gap comes from different jobs, and how much lies within equal ones."""
    return PAY.pay_gap_decomposition(_unified(spark, source_root))


def edition_changes(spark: SparkSession, source_root: str) -> DataFrame:
    """Which of the report's shares really changed from one edition to the next."""
    return CH.edition_changes(_unified(spark, source_root))


def pay_drivers(spark: SparkSession, source_root: str) -> DataFrame:
    """How much each answer changes the odds of high pay when the other answers are the same."""
    return D.pay_drivers(curate_unified(spark, source_root))


def answer_associations(spark: SparkSession, source_root: str) -> DataFrame:
    """How strongly the answers to every two questions of an edition are linked, single tools included."""
    path = job_root(spark, "answer_associations", source_root) + "/pairs"
    parquet_sink(AS.answer_pairs(curate_unified(spark, source_root)), path)
    return AS.associations(parquet_scan(spark, path))


# --- comments --------------------------------------------------------------


def redact_comments(spark: SparkSession, source_root: str) -> DataFrame:
    """Comments with e-mail addresses and phone numbers removed; the published
    cleaned tables carry the redacted text."""
    root = job_root(spark, "redact_comments", source_root)
    for edition, cleaned in ED.cleaned_sources(spark, source_root).items():
        parquet_sink(C.redact_cleaned_table(cleaned), f"{root}/cleaned/{edition}")
    return C.redact_comments(C.comment_rows(spark, source_root))


def comment_top_words(spark: SparkSession, source_root: str) -> DataFrame:
    """Twenty most frequent comment words per edition."""
    return C.comment_top_words(C.comment_rows(spark, source_root))


# --- estimates and weights -------------------------------------------------


def approx_age_quantiles(spark: SparkSession, source_root: str) -> DataFrame:
    """Approximate age quartiles and 90th percentile per edition."""
    return E.approx_age_quantiles(_unified(spark, source_root))


def approx_distinct_respondents(spark: SparkSession, source_root: str) -> DataFrame:
    """Approximate distinct respondent ids per edition."""
    return E.approx_distinct_respondents(_unified(spark, source_root))


def stratified_sample(spark: SparkSession, source_root: str, seed: int = 42) -> DataFrame:
    """A one-in-ten sample of unified rows, drawn within each edition."""
    sampled = {edition: E.sample_rows(df, 0.1, seed) for edition, df in ED.cleaned_sources(spark, source_root).items()}
    return ED.conform_editions(sampled, read_column_map(spark, source_root))


def rake_weights(spark: SparkSession, source_root: str) -> DataFrame:
    """Raking weights of the latest edition to the previous edition's margins."""
    return E.rake_weights(_unified(spark, source_root))


def weighted_seniority_share(spark: SparkSession, source_root: str) -> DataFrame:
    """Seniority shares of the latest edition after raking."""
    return E.weighted_seniority_share(_unified(spark, source_root))


def language_heavy_hitters(spark: SparkSession, source_root: str) -> DataFrame:
    """Approximate ten most mentioned languages over all editions."""
    return E.language_heavy_hitters(_unified(spark, source_root))


# --- pulse answer log ------------------------------------------------------

ANSWER_LOG_TABLE = "answer_events"
QUESTIONS_TABLE = "questions"


def _events(spark: SparkSession, source_root: str) -> DataFrame:
    return read_table(spark, source_root, ANSWER_LOG_TABLE, AL.ANSWER_EVENT_SCHEMA)


def _questions(spark: SparkSession, source_root: str) -> DataFrame:
    return read_table(spark, source_root, QUESTIONS_TABLE, QUESTIONS_SCHEMA)


def _valid(spark: SparkSession, source_root: str) -> DataFrame:
    return AL.valid_events(_events(spark, source_root), AL.question_lookup(_questions(spark, source_root)))


def _current(spark: SparkSession, source_root: str) -> DataFrame:
    return AL.current_answers(_valid(spark, source_root))


def _question_codes(spark: SparkSession, source_root: str) -> list[str]:
    rows = _questions(spark, source_root).select("question_code", "position").collect()
    return [r.question_code for r in sorted(rows, key=lambda r: (r.position, r.question_code))]


def _log_source(spark: SparkSession, source_root: str, root: str) -> dict[str, str]:
    """Where the streams find the answer log, and the checkpoint that belongs to it.

    A log stored as a folder grows by files, each read once. A log that is one
    file is replaced to grow, which a stream does not notice: its checkpoint is
    named after the file's time of change, so that a new file is read in full
    and the events already landed are recognised as copies.
    """
    path = table_path(source_root, ANSWER_LOG_TABLE)
    log = read_table(spark, source_root, ANSWER_LOG_TABLE)
    if any(f.rstrip("/").rsplit("/", 1)[-1] != f"{ANSWER_LOG_TABLE}.parquet" for f in log.inputFiles()):
        return {"log_folder": path, "file_glob": "*.parquet", "checkpoint": f"{root}/checkpoint"}
    changed = log.select(F.unix_micros("_metadata.file_modification_time").alias("t")).first()
    version = changed.t if changed else 0
    return {"log_folder": source_root, "file_glob": f"{ANSWER_LOG_TABLE}.parquet", "checkpoint": f"{root}/checkpoint-{version}"}


def ingest_answer_events(spark: SparkSession, source_root: str) -> DataFrame:
    """Land the answer log with the streaming job; returns the landed valid events."""
    root = job_root(spark, "ingest_answer_events", source_root)
    query = AL.start_ingest(
        spark,
        questions=_questions(spark, source_root),
        valid_path=f"{root}/valid",
        quarantine_path=f"{root}/quarantine",
        **_log_source(spark, source_root, root),
    )
    query.awaitTermination()
    return AL.read_landed(spark, f"{root}/valid")


def quarantine_answer_events(spark: SparkSession, source_root: str) -> DataFrame:
    """Invalid events of the answer log with the reason each was rejected."""
    return AL.invalid_events(_events(spark, source_root), AL.question_lookup(_questions(spark, source_root)))


def latest_answers(spark: SparkSession, source_root: str) -> DataFrame:
    """Keep the current-answers table merged by the streaming job; returns its current answers."""
    root = job_root(spark, "current_answers", source_root)
    query = AL.start_current_answers(
        spark,
        questions=_questions(spark, source_root),
        path=f"{root}/current",
        **_log_source(spark, source_root, root),
    )
    query.awaitTermination()
    return AL.read_current_answers(spark, f"{root}/current")


def answer_history(spark: SparkSession, source_root: str) -> DataFrame:
    """Keep every answer that was ever current with the streaming job; returns each with its time span."""
    root = job_root(spark, "answer_history", source_root)
    query = AL.start_answer_history(
        spark, questions=_questions(spark, source_root), path=f"{root}/history", **_log_source(spark, source_root, root)
    )
    query.awaitTermination()
    return AL.read_answer_history(spark, f"{root}/history")


def pulse_results_over_time(spark: SparkSession, source_root: str) -> DataFrame:
    """Every choice's share of the pulse's answers as it stood at the end of each day."""
    changes = _valid(spark, source_root).where(F.col("action").isin(AL.ANSWER, AL.CLEAR))
    # One row per calendar day of the pulse.
    days = [r.day for r in changes.select(AL.received_date(F.col("received_at")).alias("day")).distinct().collect()]
    return P.results_over_time(answer_history(spark, source_root), days, _questions(spark, source_root))


def pulse_wide_responses(spark: SparkSession, source_root: str) -> DataFrame:
    """One row per pulse respondent with a column per question."""
    valid = _valid(spark, source_root)
    return P.wide_responses(valid, AL.current_answers(valid), _question_codes(spark, source_root))


def append_pulse_to_unified(spark: SparkSession, source_root: str) -> DataFrame:
    """Add the submitted pulse responses to the unified table as their own edition."""
    table = U.bring_up_to_date(spark, source_root)[0]
    part = U.write_edition(table, P.PULSE_EDITION, P.pulse_as_unified(pulse_wide_responses(spark, source_root)))
    return U.stored_rows(table, table.commit(lambda parts: parts | part), [P.PULSE_EDITION])


def pulse_completion_funnel(spark: SparkSession, source_root: str) -> DataFrame:
    """Respondents who reached each question, against those who started."""
    return P.completion_funnel(_valid(spark, source_root), _questions(spark, source_root))


def pulse_dropoff(spark: SparkSession, source_root: str) -> DataFrame:
    """Furthest question answered by respondents who never submitted."""
    return P.dropoff(_valid(spark, source_root), _questions(spark, source_root))


def pulse_hourly_activity(spark: SparkSession, source_root: str) -> DataFrame:
    """Events, starts, submits and respondents per hour of answering."""
    return P.hourly_activity(_valid(spark, source_root))


def pulse_sessions(spark: SparkSession, source_root: str) -> DataFrame:
    """Respondents' activity split into sessions."""
    return P.sessions(_valid(spark, source_root))


def pulse_time_to_complete(spark: SparkSession, source_root: str) -> DataFrame:
    """Seconds from start to submit per respondent."""
    return P.time_to_complete(_valid(spark, source_root))


def pulse_speeders(spark: SparkSession, source_root: str) -> DataFrame:
    """Respondents who completed implausibly fast; also written to a review table."""
    flagged = P.speeders(_valid(spark, source_root))
    path = job_root(spark, "pulse_speeders", source_root) + "/review"
    parquet_sink(flagged, path)
    return parquet_scan(spark, path)


def pulse_late_events(spark: SparkSession, source_root: str) -> DataFrame:
    """Events that reached the server more than an hour after answering."""
    return P.late_events(_events(spark, source_root))


def pulse_answer_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Respondents per choice of every choice question, over current answers."""
    return P.answer_counts(_current(spark, source_root), _questions(spark, source_root))


def pulse_answer_revisions(spark: SparkSession, source_root: str) -> DataFrame:
    """How often respondents changed their answer, per question."""
    return P.answer_revisions(_valid(spark, source_root))


def pulse_top_languages(spark: SparkSession, source_root: str) -> DataFrame:
    """Ten languages chosen by most pulse respondents."""
    return P.top_languages(_current(spark, source_root))


def pulse_device_mix(spark: SparkSession, source_root: str) -> DataFrame:
    """Respondents and completion rate per device type."""
    return P.device_mix(_valid(spark, source_root))


def pulse_hourly_active_approx(spark: SparkSession, source_root: str) -> DataFrame:
    """Approximate distinct respondents per arrival hour."""
    return P.hourly_active_approx(_events(spark, source_root))


def pulse_arrival_lag_quantiles(spark: SparkSession, source_root: str) -> DataFrame:
    """Approximate quantiles of the arrival lag."""
    return P.arrival_lag_quantiles(_events(spark, source_root))


def pulse_answer_latency(spark: SparkSession, source_root: str) -> DataFrame:
    """Time respondents spend on each question (seconds since their previous event)."""
    return P.answer_latency(_valid(spark, source_root))


def pulse_vs_latest_seniority(spark: SparkSession, source_root: str) -> DataFrame:
    """Seniority shares of the pulse next to the latest survey edition."""
    valid = _valid(spark, source_root)
    return P.pulse_vs_latest_seniority(valid, AL.current_answers(valid), _unified(spark, source_root))


# --- models ----------------------------------------------------------------


def predict_high_pay(spark: SparkSession, source_root: str) -> DataFrame:
    """Test AUC of a high-pay classifier trained on the earlier editions."""
    return M.predict_high_pay(spark, _unified(spark, source_root))


def predict_seniority(spark: SparkSession, source_root: str) -> DataFrame:
    """Test accuracy of a seniority classifier trained on the 2024 edition."""
    return M.predict_seniority(spark, _unified(spark, source_root))


def respondent_segments(spark: SparkSession, source_root: str) -> DataFrame:
    """Profile segments of respondents and what characterises each."""
    return M.respondent_segments(_unified(spark, source_root))


# --- answers outside the unified schema ------------------------------------


def experience_by_seniority(spark: SparkSession, source_root: str) -> DataFrame:
    """Experience-band mix within each edition and seniority level."""
    return X.experience_by_seniority(spark, source_root)


def disability_share_by_edition(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of each disability answer within each edition."""
    return X.disability_share_by_edition(spark, source_root)


def ideal_vs_current_work_model(spark: SparkSession, source_root: str) -> DataFrame:
    """Preferred work model within each current work model, latest edition."""
    return X.ideal_vs_current_work_model(spark, source_root)
