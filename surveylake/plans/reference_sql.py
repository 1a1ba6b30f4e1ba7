"""Reference SQL for the queries, written for DuckDB over the source tables.

Each constant restates one query's result independently of the Spark code:
the unified rows are rebuilt with a plain UNION ALL of the three edition
exports (the column map written out by hand), and the analysis is written
directly in SQL. The test suite runs both and compares the results.
"""

from __future__ import annotations

# The unified rows: the column map of the three editions written out.
UNIFIED_ROWS_SQL = """
SELECT CAST(id AS VARCHAR) AS respondent_id, CAST(idade AS INTEGER) AS age, genero AS gender,
       cor_raca_etnia AS ethnicity, estado_onde_mora AS state, regiao_onde_mora AS region,
       nivel_de_ensino AS education, cargo_atual AS job_role, nivel AS seniority,
       faixa_salarial AS salary_band, CAST(NULL AS VARCHAR) AS work_model,
       CAST(NULL AS VARCHAR) AS genai_usage,
       quais_das_linguagens_listadas_abaixo_voc_utiliza_no_trabalho AS languages,
       dentre_as_op_es_listadas_qual_sua_cloud_preferida AS clouds, '2023' AS edition
FROM wave_2023
UNION ALL
SELECT p0_a_token, CAST(p1_a_idade AS INTEGER), p1_b_genero, p1_c_cor_raca_etnia, p1_i_estado_onde_mora,
       p1_i_2_regiao_onde_mora, p1_l_nivel_de_ensino, p2_f_cargo_atual, p2_g_nivel, p2_h_faixa_salarial,
       p2_r_modelo_de_trabalho_atual, p4_m_usa_chatgpt_ou_copilot_no_trabalho,
       p4_d_linguagem_de_programacao_dia_a_dia, p4_h_cloud_dia_a_dia, '2024'
FROM wave_2024
UNION ALL
SELECT p0_a_token, CAST(p1_a_idade AS INTEGER), p1_b_genero, p1_c_cor_raca_etnia, p1_i_estado_onde_mora,
       p1_i_2_regiao_onde_mora, p1_l_nivel_de_ensino, p2_f_cargo_atual, p2_g_nivel, p2_h_faixa_salarial,
       p2_q_modelo_de_trabalho_atual, p4_j_usa_chatgpt_ou_copilot_no_trabalho,
       p4_c_linguagem_preferida, p4_e_cloud_dia_a_dia, '2025_2026'
FROM wave_2025_2026
"""

LATEST = "edition LIKE '2025%'"
HIGH_PAY = "(salary_band LIKE '%16.001%' OR lower(salary_band) LIKE '%acima de%')"
TWO_GENDERS = "gender IN ('Feminino', 'Masculino')"
GENAI_STATUS = "CASE WHEN genai_usage LIKE '%Não utilizo%' THEN 'Não usa' WHEN genai_usage IS NOT NULL THEN 'Usa IA' END"


def filled(c: str) -> str:
    return f"({c} IS NOT NULL AND trim({c}, ' ') <> '')"


def pieces(c: str) -> str:
    return f"list_transform(string_split_regex({c}, ',[\\t\\n\\x0B\\f\\r ]*'), lambda x: trim(x, ' '))"


def with_unified(body: str) -> str:
    return f"WITH unified AS ({UNIFIED_ROWS_SQL})\n{body}"


def dense_share(grp: str, cat: str, where: str, source: str = "unified") -> str:
    """Dense within-group shares of ``cat`` per ``grp``; ``source`` may be a CTE."""
    return f"""
, share_rows AS (SELECT {grp} AS grp, {cat} AS category FROM {source} WHERE {where})
, share_counts AS (SELECT grp, category, count(*) AS n FROM share_rows GROUP BY grp, category)
, share_groups AS (SELECT grp, sum(n) AS total FROM share_counts GROUP BY grp)
, share_cats AS (SELECT DISTINCT category FROM share_counts)
SELECT g.grp, c.category, CAST(coalesce(k.n, 0) AS BIGINT) AS n,
       100.0::DOUBLE * coalesce(k.n, 0) / g.total AS pct
FROM share_groups g CROSS JOIN share_cats c
LEFT JOIN share_counts k ON k.grp IS NOT DISTINCT FROM g.grp AND k.category IS NOT DISTINCT FROM c.category
"""


def ranking(label_expr: str, source: str, where: str, highlight: int, k: int = 10) -> str:
    return f"""
, rank_counts AS (SELECT {label_expr} AS label, count(*) AS n FROM {source} WHERE {where} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank, label, n,
       row_number() OVER (ORDER BY n DESC, label) <= {highlight} AS highlighted
FROM rank_counts ORDER BY n DESC, label LIMIT {k}
"""


def mentions(column: str, where: str) -> str:
    return f"""
, mention_rows AS (SELECT edition, unnest({pieces(column)}) AS label FROM unified WHERE {column} IS NOT NULL AND {where})
"""


TOP_ROLES_SQL = with_unified(ranking("job_role", "unified", f"{LATEST} AND {filled('job_role')}", 3))

SENIORITY_BY_EDITION_SQL = with_unified(
    dense_share("edition", "seniority", filled("seniority")).replace(
        "SELECT g.grp, c.category,", ", dense AS (SELECT g.grp, c.category,", 1
    )
    + """)
SELECT grp, category, n, pct,
       CAST(CASE category WHEN 'Júnior' THEN 1 WHEN 'Pleno' THEN 2 WHEN 'Sênior' THEN 3
            WHEN 'Especialista/Staff+' THEN 4 END AS INTEGER) AS position
FROM dense WHERE category IN ('Júnior', 'Pleno', 'Sênior', 'Especialista/Staff+')
"""
)

HIGH_PAY_VOLUME_SQL = with_unified(ranking("job_role", "unified", f"{LATEST} AND job_role IS NOT NULL AND {HIGH_PAY}", 2))

HIGH_PAY_RATE_SQL = with_unified(
    f"""
, rates AS (
  SELECT job_role AS label, count(*) AS n, CAST(count(*) FILTER (WHERE {HIGH_PAY}) AS BIGINT) AS hits
  FROM unified WHERE {LATEST} AND job_role IS NOT NULL GROUP BY job_role)
, kept AS (SELECT label, n, hits, 100.0::DOUBLE * hits / n AS pct FROM rates WHERE n >= 10 AND hits > 0)
SELECT CAST(row_number() OVER (ORDER BY pct DESC, label) AS INTEGER) AS rank, label, n, hits, pct,
       row_number() OVER (ORDER BY pct DESC, label) <= 3 AS highlighted
FROM kept ORDER BY pct DESC, label LIMIT 10
"""
)

GENDER_BY_EDITION_SQL = with_unified(dense_share("edition", "gender", TWO_GENDERS))

GENDER_BY_SENIORITY_SQL = with_unified(
    dense_share("seniority", "gender", f"{LATEST} AND {TWO_GENDERS} AND seniority IS NOT NULL")
)

TOP_LANGUAGES_SQL = with_unified(mentions("languages", LATEST) + ranking("label", "mention_rows", "TRUE", 3))

TOP_CLOUDS_SQL = with_unified(mentions("clouds", LATEST) + ranking("label", "mention_rows", "TRUE", 3))

GENAI_BY_EDITION_SQL = with_unified(dense_share("edition", GENAI_STATUS, "genai_usage IS NOT NULL"))

GENAI_BY_SENIORITY_SQL = with_unified(
    dense_share("seniority", GENAI_STATUS, f"{LATEST} AND seniority IS NOT NULL AND genai_usage IS NOT NULL")
)

REGION_BY_EDITION_SQL = with_unified(dense_share("edition", "region", filled("region")))

WORK_MODEL_BY_EDITION_SQL = with_unified(dense_share("edition", "work_model", filled("work_model")))

GENDER_CROSSTAB_SQL = with_unified(
    f"""
SELECT edition, count(*) FILTER (WHERE gender = 'Feminino') AS feminino,
       count(*) FILTER (WHERE gender = 'Masculino') AS masculino
FROM unified WHERE {TWO_GENDERS} GROUP BY edition
"""
)

SALARY_BAND_SHARE_SQL = with_unified(dense_share("edition", "salary_band", filled("salary_band")))

HIGH_PAY_GAP_BY_SENIORITY_SQL = with_unified(
    f"""
SELECT seniority, gender, count(*) AS n, count(*) FILTER (WHERE {HIGH_PAY}) AS hits,
       100.0::DOUBLE * count(*) FILTER (WHERE {HIGH_PAY}) / count(*) AS pct
FROM unified WHERE {LATEST} AND {TWO_GENDERS} AND seniority IS NOT NULL GROUP BY seniority, gender
"""
)

HIGH_PAY_RATE_BY_REGION_SQL = with_unified(
    f"""
SELECT edition, region, count(*) AS n, count(*) FILTER (WHERE {HIGH_PAY}) AS hits,
       100.0::DOUBLE * count(*) FILTER (WHERE {HIGH_PAY}) / count(*) AS pct
FROM unified WHERE {filled('region')} GROUP BY edition, region
"""
)

LANGUAGE_REACH_SQL = with_unified(
    f"""
, answers AS (SELECT edition, list_distinct(list_filter({pieces('languages')}, lambda x: x <> '')) AS langs
              FROM unified WHERE languages IS NOT NULL)
, totals AS (SELECT edition, count(*) AS respondents FROM answers GROUP BY edition)
, people AS (SELECT edition, language, count(*) AS people
             FROM (SELECT edition, unnest(langs) AS language FROM answers) GROUP BY edition, language)
SELECT p.edition, p.language, p.people, t.respondents, 100.0::DOUBLE * p.people / t.respondents AS pct
FROM people p JOIN totals t USING (edition)
"""
)

TOP_LANGUAGES_BY_EDITION_SQL = with_unified(
    mentions("languages", "TRUE")
    + """
, counts AS (SELECT edition, label, count(*) AS n FROM mention_rows GROUP BY edition, label)
, ranked AS (SELECT edition, CAST(row_number() OVER (PARTITION BY edition ORDER BY n DESC, label) AS INTEGER) AS rank,
                    label, n FROM counts)
SELECT edition, rank, label, n FROM ranked WHERE rank <= 10
"""
)

LANGUAGE_PAIRS_SQL = with_unified(
    f"""
, sets AS (SELECT row_number() OVER () AS rid,
                  list_distinct(list_filter({pieces('languages')}, lambda x: x <> '')) AS langs
           FROM unified WHERE {LATEST} AND languages IS NOT NULL)
, items AS (SELECT rid, unnest(langs) AS lang FROM sets)
, pairs AS (SELECT a.lang AS first, b.lang AS second, count(*) AS together
            FROM items a JOIN items b ON a.rid = b.rid AND a.lang < b.lang GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY together DESC, first, second) AS INTEGER) AS rank, first, second, together
FROM pairs ORDER BY together DESC, first, second LIMIT 20
"""
)

CLOUD_BY_ROLE_SQL = with_unified(
    f"""
, cloud_rows AS (SELECT job_role, unnest({pieces('clouds')}) AS piece
                 FROM unified WHERE {LATEST} AND {filled('job_role')} AND clouds IS NOT NULL)
"""
    + dense_share("job_role", "piece", "TRUE", source="cloud_rows")
)

GENAI_BY_ROLE_SQL = with_unified(
    f"""
SELECT job_role, count(*) AS n, count(*) FILTER (WHERE ({GENAI_STATUS}) = 'Usa IA') AS users,
       100.0::DOUBLE * count(*) FILTER (WHERE ({GENAI_STATUS}) = 'Usa IA') / count(*) AS pct
FROM unified WHERE {LATEST} AND {filled('job_role')} AND genai_usage IS NOT NULL
GROUP BY job_role HAVING count(*) >= 10
"""
)

WORK_MODEL_BY_SENIORITY_SQL = with_unified(
    dense_share("seniority", "work_model", f"{LATEST} AND {filled('seniority')} AND {filled('work_model')}")
)

SENIORITY_BY_REGION_SQL = with_unified(dense_share("region", "seniority", f"{filled('region')} AND {filled('seniority')}"))

ETHNICITY_BY_EDITION_SQL = with_unified(dense_share("edition", "ethnicity", filled("ethnicity")))

EDUCATION_BY_SENIORITY_SQL = with_unified(
    dense_share("seniority", "education", f"{LATEST} AND {filled('seniority')} AND {filled('education')}")
)

GENDER_BY_SENIORITY_BY_EDITION_SQL = with_unified(
    f"""
, groups AS (SELECT edition, seniority, count(*) AS total FROM unified
             WHERE {TWO_GENDERS} AND seniority IS NOT NULL GROUP BY edition, seniority)
, cells AS (SELECT g.edition, g.seniority, x.gender, g.total FROM groups g,
            (VALUES ('Feminino'), ('Masculino')) x(gender))
SELECT c.edition, c.seniority, c.gender, count(u.gender) AS n, 100.0::DOUBLE * count(u.gender) / c.total AS pct
FROM cells c LEFT JOIN unified u
  ON u.edition = c.edition AND u.seniority = c.seniority AND u.gender = c.gender
GROUP BY c.edition, c.seniority, c.gender, c.total
"""
)

SENIORITY_SHARE_CHANGE_SQL = with_unified(
    dense_share("edition", "seniority", filled("seniority")).replace(
        "SELECT g.grp, c.category,", ", dense AS (SELECT g.grp, c.category,", 1
    )
    + """)
SELECT grp AS edition, category AS seniority, n, pct,
       lag(grp) OVER (PARTITION BY category ORDER BY grp) AS previous_edition,
       lag(pct) OVER (PARTITION BY category ORDER BY grp) AS previous_pct,
       pct - lag(pct) OVER (PARTITION BY category ORDER BY grp) AS delta_pp
FROM dense
"""
)

ROLE_RANK_BY_EDITION_SQL = with_unified(
    f"""
, counts AS (SELECT edition, job_role, count(*) AS n FROM unified WHERE {filled('job_role')} GROUP BY edition, job_role)
, ranked AS (SELECT edition, job_role, n, CAST(rank() OVER (PARTITION BY edition ORDER BY n DESC) AS INTEGER) AS rank
             FROM counts)
, editions AS (SELECT edition, lag(edition) OVER (ORDER BY edition) AS previous_edition
               FROM (SELECT DISTINCT edition FROM counts))
SELECT r.edition, r.job_role, r.n, r.rank, p.rank AS previous_rank, CAST(p.rank - r.rank AS INTEGER) AS rank_change
FROM ranked r JOIN editions e USING (edition)
LEFT JOIN ranked p ON p.edition = e.previous_edition AND p.job_role = r.job_role
"""
)

NORMALIZED_TOP_ROLES_SQL = with_unified(
    ranking("lower(trim(job_role, ' '))", "unified", f"{LATEST} AND job_role IS NOT NULL AND lower(trim(job_role, ' ')) <> ''", 3)
)

ANSWER_VARIANTS_SQL = with_unified(
    """
, cells AS (
  SELECT 'gender' AS column_name, gender AS value FROM unified UNION ALL
  SELECT 'region', region FROM unified UNION ALL
  SELECT 'job_role', job_role FROM unified UNION ALL
  SELECT 'seniority', seniority FROM unified UNION ALL
  SELECT 'work_model', work_model FROM unified)
, counts AS (SELECT column_name, lower(trim(value, ' ')) AS normalized, value AS variant, count(*) AS n
             FROM cells WHERE value IS NOT NULL AND lower(trim(value, ' ')) <> '' GROUP BY ALL)
SELECT column_name, normalized, variant, n FROM counts
QUALIFY count(*) OVER (PARTITION BY column_name, normalized) >= 2
"""
)

_PROFILE_COLUMNS = (
    ("respondent_id", True), ("age", False), ("gender", True), ("ethnicity", True), ("state", True),
    ("region", True), ("education", True), ("job_role", True), ("seniority", True), ("salary_band", True),
    ("work_model", True), ("genai_usage", True), ("languages", True), ("clouds", True),
)

NULL_PROFILE_SQL = with_unified(
    "\nUNION ALL\n".join(
        f"SELECT edition, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '')" if is_text else "CAST(0 AS BIGINT)")
        + " AS blanks FROM unified GROUP BY edition"
        for c, is_text in _PROFILE_COLUMNS
    )
)

AGE_OUTLIERS_SQL = with_unified(
    """
SELECT edition, count(*) AS rows, count(*) FILTER (WHERE age IS NULL) AS null_age,
       count(*) FILTER (WHERE age < 16) AS too_young, count(*) FILTER (WHERE age > 80) AS too_old,
       count(*) FILTER (WHERE age BETWEEN 16 AND 80) AS plausible
FROM unified GROUP BY edition
"""
)

AGE_PROFILE_SQL = with_unified(
    """
, ages AS (SELECT edition, age FROM unified WHERE age BETWEEN 16 AND 80)
, ordered AS (SELECT edition, age, row_number() OVER (PARTITION BY edition ORDER BY age) AS pos,
                     count(*) OVER (PARTITION BY edition) AS n FROM ages)
SELECT edition, max(n) AS n, min(age) AS min_age, max(age) AS max_age, avg(age)::DOUBLE AS mean_age,
       min(age) FILTER (WHERE 2 * pos >= n) AS median_age
FROM ordered GROUP BY edition
"""
)

RESPONDENTS_CUBE_SQL = with_unified(
    """
SELECT edition, region, seniority,
       CAST(4 * grouping(edition) + 2 * grouping(region) + grouping(seniority) AS INTEGER) AS level,
       count(*) AS n
FROM unified GROUP BY CUBE (edition, region, seniority)
"""
)

STATE_REGION_CONFLICTS_SQL = with_unified(
    f"""
, counts AS (SELECT state, region, count(*) AS n FROM unified
             WHERE {filled('state')} AND {filled('region')} GROUP BY state, region)
, majority AS (SELECT state, region AS majority_region FROM counts
               QUALIFY row_number() OVER (PARTITION BY state ORDER BY n DESC, region) = 1)
SELECT c.state, c.region, c.n, m.majority_region FROM counts c JOIN majority m USING (state)
WHERE c.region <> m.majority_region
"""
)

IMPUTE_REGION_SQL = with_unified(
    f"""
, counts AS (SELECT state, region, count(*) AS n FROM unified
             WHERE state IS NOT NULL AND {filled('region')} GROUP BY state, region)
, majority AS (SELECT state, region AS majority_region FROM counts
               QUALIFY row_number() OVER (PARTITION BY state ORDER BY n DESC, region) = 1)
, filled_rows AS (
  SELECT u.edition,
         CASE WHEN {filled('u.region')} THEN u.region ELSE m.majority_region END AS region,
         (NOT {filled('u.region')}) AND m.majority_region IS NOT NULL AS imputed
  FROM unified u LEFT JOIN majority m ON u.state = m.state AND {filled('u.state')})
SELECT edition, region, count(*) AS n, count(*) FILTER (WHERE imputed) AS imputed
FROM filled_rows GROUP BY edition, region
"""
)

MULTI_SELECT_AUDIT_SQL = with_unified(
    "\nUNION ALL\n".join(
        f"""SELECT edition, '{c}' AS column_name, count(*) AS answers,
       count(*) FILTER (WHERE list_contains({pieces(c)}, '')) AS empty_piece,
       count(*) FILTER (WHERE len(list_distinct({pieces(c)})) < len({pieces(c)})) AS repeated_piece,
       avg(len({pieces(c)}))::DOUBLE AS mean_pieces
FROM unified WHERE {c} IS NOT NULL GROUP BY edition"""
        for c in ("languages", "clouds", "genai_usage")
    )
)

HARMONIZE_EDITIONS_SQL = with_unified("SELECT * FROM unified")

CATALOG_TABLE_SQL = with_unified("SELECT edition, count(*) AS rows FROM unified GROUP BY edition")

REFRESH_ONE_EDITION_SQL = HARMONIZE_EDITIONS_SQL

# --- the edition exports ---------------------------------------------------

_EXPORTS = (
    ("2023", "wave_2023", "id", "data_hora_de_envio", "comentarios_finais"),
    ("2024", "wave_2024", "p0_a_token", "p0_b_data_hora_de_envio", "p8_a_comentarios_finais"),
    ("2025_2026", "wave_2025_2026", "p0_a_token", "p0_b_data_hora_de_envio", "p8_a_comentarios_finais"),
)

RESPONDENTS_BY_EDITION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS edition, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(DISTINCT {i}) FROM {t}) AS distinct_ids,
       (SELECT count(*) FROM (SELECT {i} FROM {t} GROUP BY {i} HAVING count(*) > 1)) AS shared_ids,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"""
    for e, t, i, _, _ in _EXPORTS
)

DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS edition, CAST(any_value({i}) AS VARCHAR) AS respondent_id, count(*) - 1 AS copies
FROM {t} GROUP BY {t} HAVING count(*) >= 2"""
    for e, t, i, _, _ in _EXPORTS
)


def _submission_time(c: str) -> str:
    return f"coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%d/%m/%Y %H:%M'))"


DAILY_SUBMISSIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS edition, CAST({_submission_time(ts)} AS DATE) AS day, count(*) AS submissions
FROM {t} GROUP BY 1, 2"""
    for e, t, _, ts, _ in _EXPORTS
)

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE = r"\(\d{2}\) ?9?\d{4}-\d{4}"

REDACT_COMMENTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS edition, CAST({i} AS VARCHAR) AS respondent_id,
       regexp_replace(regexp_replace({c}, '{EMAIL}', '[email]', 'g'), '{PHONE}', '[phone]', 'g') AS comment
FROM {t} WHERE {c} IS NOT NULL"""
    for e, t, i, _, c in _EXPORTS
)

COMMENT_TOP_WORDS_SQL = (
    "WITH words AS ("
    + "\nUNION ALL\n".join(
        f"SELECT '{e}' AS edition, unnest(regexp_extract_all(lower({c}), '\\p{{L}}+')) AS word FROM {t} WHERE {c} IS NOT NULL"
        for e, t, _, _, c in _EXPORTS
    )
    + """)
, counts AS (SELECT edition, word, count(*) AS n FROM words WHERE length(word) >= 3 GROUP BY edition, word)
SELECT edition, CAST(row_number() OVER (PARTITION BY edition ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts QUALIFY rank <= 20
"""
)

# --- the answer log --------------------------------------------------------

VALID_EVENTS_SQL = """
WITH events AS (SELECT DISTINCT ON (event_id) * FROM answer_events ORDER BY event_id)
, checked AS (
  SELECT e.*,
         CASE WHEN e.action IN ('answer', 'clear') AND q.question_code IS NULL THEN 'unknown_question'
              WHEN e.action = 'answer' AND e.answer IS NOT NULL AND q.kind = 'single'
                   AND NOT coalesce(list_contains(q.options, e.answer), FALSE) THEN 'not_an_option'
              WHEN e.action = 'answer' AND e.answer IS NOT NULL AND q.kind = 'number'
                   AND NOT regexp_full_match(e.answer, '[0-9]{1,3}') THEN 'not_a_number' END AS reason
  FROM events e LEFT JOIN questions q ON e.question_code = q.question_code)
, valid AS (SELECT event_id, respondent_token, action, question_code, revision, answer, answered_at, received_at, client
            FROM checked WHERE reason IS NULL)
, current_answers AS (
  SELECT respondent_token, question_code, answer, revision, answered_at FROM (
    SELECT *, row_number() OVER (PARTITION BY respondent_token, question_code
                                 ORDER BY revision DESC, received_at DESC, event_id DESC) AS r
    FROM valid WHERE action IN ('answer', 'clear'))
  WHERE r = 1 AND action = 'answer')
, status AS (
  SELECT respondent_token, min(answered_at) FILTER (WHERE action = 'start') AS started_at,
         max(answered_at) FILTER (WHERE action = 'submit') AS submitted_at,
         bool_or(action = 'start') AS has_start, bool_or(action = 'submit') AS submitted
  FROM valid GROUP BY respondent_token)
"""

QUARANTINE_ANSWER_EVENTS_SQL = VALID_EVENTS_SQL + """
SELECT event_id, respondent_token, question_code, answer, reason FROM checked WHERE reason IS NOT NULL
"""

INGEST_ANSWER_EVENTS_SQL = VALID_EVENTS_SQL + "SELECT * FROM valid"

LATEST_ANSWERS_SQL = VALID_EVENTS_SQL + "SELECT * FROM current_answers"

PULSE_WIDE_RESPONSES_SQL = VALID_EVENTS_SQL + """
SELECT s.respondent_token, s.started_at, s.submitted,
""" + ",\n".join(
    f"       max(c.answer) FILTER (WHERE c.question_code = '{code}') AS q{code.replace('.', '')}"
    for code in ("1.a", "1.b", "1.i", "2.f", "2.g", "2.h", "2.q", "4.c", "4.e", "4.j", "8.a")
) + """
FROM status s LEFT JOIN current_answers c USING (respondent_token)
GROUP BY s.respondent_token, s.started_at, s.submitted
"""

PULSE_COMPLETION_FUNNEL_SQL = VALID_EVENTS_SQL + """
, started AS (SELECT count(DISTINCT respondent_token) AS started FROM valid WHERE action = 'start')
, reached AS (SELECT question_code, count(DISTINCT respondent_token) AS reached FROM valid
              WHERE action = 'answer' GROUP BY question_code)
SELECT q.question_code, q.position, coalesce(r.reached, 0) AS reached, s.started,
       100.0::DOUBLE * coalesce(r.reached, 0) / s.started AS pct
FROM questions q LEFT JOIN reached r USING (question_code), started s
"""

PULSE_DROPOFF_SQL = VALID_EVENTS_SQL + """
, furthest AS (SELECT v.respondent_token, arg_max(v.question_code, q.position) AS last_question,
                      max(q.position) AS position
               FROM valid v JOIN questions q USING (question_code) WHERE v.action = 'answer'
               GROUP BY v.respondent_token)
SELECT f.last_question, f.position, count(*) AS respondents
FROM status s LEFT JOIN furthest f USING (respondent_token)
WHERE s.has_start AND NOT s.submitted GROUP BY f.last_question, f.position
"""

PULSE_HOURLY_ACTIVITY_SQL = VALID_EVENTS_SQL + """
SELECT date_trunc('hour', answered_at) AS hour, count(*) AS events,
       count(*) FILTER (WHERE action = 'start') AS starts, count(*) FILTER (WHERE action = 'submit') AS submits,
       count(DISTINCT respondent_token) AS respondents
FROM valid GROUP BY 1
"""

PULSE_SESSIONS_SQL = VALID_EVENTS_SQL + """
, gaps AS (SELECT respondent_token, answered_at, action,
                  CASE WHEN answered_at - lag(answered_at) OVER (PARTITION BY respondent_token ORDER BY answered_at)
                            <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts_session
           FROM valid)
, numbered AS (SELECT *, sum(starts_session) OVER (PARTITION BY respondent_token ORDER BY answered_at
                                                   ROWS UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT respondent_token, min(answered_at) AS session_start, max(answered_at) AS session_end,
       count(*) AS events, bool_or(action = 'submit') AS submitted
FROM numbered GROUP BY respondent_token, session
"""

PULSE_TIME_TO_COMPLETE_SQL = VALID_EVENTS_SQL + """
SELECT respondent_token, started_at, submitted_at,
       (epoch_us(submitted_at) - epoch_us(started_at)) / 1e6 AS seconds
FROM status WHERE started_at IS NOT NULL AND submitted_at IS NOT NULL
"""

PULSE_SPEEDERS_SQL = VALID_EVENTS_SQL + """
, fast AS (SELECT respondent_token, (epoch_us(submitted_at) - epoch_us(started_at)) / 1e6 AS seconds
           FROM status WHERE started_at IS NOT NULL AND submitted_at IS NOT NULL)
, answered AS (SELECT respondent_token, count(DISTINCT question_code) AS answered FROM valid
               WHERE action = 'answer' AND answer IS NOT NULL GROUP BY respondent_token)
SELECT f.respondent_token, f.seconds, coalesce(a.answered, 0) AS answered
FROM fast f LEFT JOIN answered a USING (respondent_token) WHERE f.seconds < 90
"""

PULSE_LATE_EVENTS_SQL = """
WITH events AS (SELECT DISTINCT ON (event_id) * FROM answer_events ORDER BY event_id)
SELECT event_id, respondent_token, answered_at, received_at,
       (epoch_us(received_at) - epoch_us(answered_at)) / 1e6 AS lateness_seconds
FROM events WHERE (epoch_us(received_at) - epoch_us(answered_at)) / 1e6 > 3600
"""

PULSE_ANSWER_COUNTS_SQL = VALID_EVENTS_SQL + f"""
, choices AS (
  SELECT c.question_code, c.respondent_token,
         CASE WHEN q.kind = 'single' THEN [c.answer]
              ELSE list_distinct(list_filter({pieces('c.answer')}, lambda x: x <> '')) END AS picked
  FROM current_answers c JOIN questions q USING (question_code)
  WHERE q.kind IN ('single', 'multi') AND c.answer IS NOT NULL)
SELECT question_code, choice, count(DISTINCT respondent_token) AS respondents
FROM (SELECT question_code, respondent_token, unnest(picked) AS choice FROM choices)
GROUP BY question_code, choice
"""

PULSE_ANSWER_REVISIONS_SQL = VALID_EVENTS_SQL + """
SELECT question_code, count(DISTINCT respondent_token) AS answered,
       count(DISTINCT respondent_token) FILTER (WHERE revision >= 2) AS revised,
       100.0::DOUBLE * count(DISTINCT respondent_token) FILTER (WHERE revision >= 2)
         / count(DISTINCT respondent_token) AS pct
FROM valid WHERE action = 'answer' GROUP BY question_code
"""

PULSE_TOP_LANGUAGES_SQL = VALID_EVENTS_SQL + f"""
, langs AS (SELECT respondent_token, unnest(list_distinct(list_filter({pieces('answer')}, lambda x: x <> ''))) AS label
            FROM current_answers WHERE question_code = '4.c' AND answer IS NOT NULL)
, counts AS (SELECT label, count(DISTINCT respondent_token) AS respondents FROM langs GROUP BY label)
SELECT CAST(row_number() OVER (ORDER BY respondents DESC, label) AS INTEGER) AS rank, label, respondents
FROM counts ORDER BY respondents DESC, label LIMIT 10
"""

PULSE_DEVICE_MIX_SQL = VALID_EVENTS_SQL + """
SELECT client.device AS device, count(DISTINCT respondent_token) AS respondents,
       count(DISTINCT respondent_token) FILTER (WHERE action = 'submit') AS submitted,
       100.0::DOUBLE * count(DISTINCT respondent_token) FILTER (WHERE action = 'submit')
         / count(DISTINCT respondent_token) AS pct
FROM valid GROUP BY client.device
"""

PULSE_VS_LATEST_SENIORITY_SQL = VALID_EVENTS_SQL + f"""
, unified AS ({UNIFIED_ROWS_SQL})
, pulse AS (SELECT c.answer AS level, count(*) AS p FROM current_answers c JOIN status s USING (respondent_token)
            WHERE s.submitted AND c.question_code = '2.g' AND c.answer IS NOT NULL GROUP BY c.answer)
, survey AS (SELECT seniority AS level, count(*) AS s FROM unified
             WHERE {LATEST} AND {filled('seniority')} GROUP BY seniority)
SELECT coalesce(p.level, s.level) AS level,
       coalesce(100.0::DOUBLE * p.p / (SELECT sum(p) FROM pulse), 0.0) AS pulse_pct,
       coalesce(100.0::DOUBLE * s.s / (SELECT sum(s) FROM survey), 0.0) AS latest_pct,
       coalesce(100.0::DOUBLE * p.p / (SELECT sum(p) FROM pulse), 0.0)
         - coalesce(100.0::DOUBLE * s.s / (SELECT sum(s) FROM survey), 0.0) AS delta_pp
FROM pulse p FULL OUTER JOIN survey s ON p.level = s.level
"""

# Queries whose result the SQL above states, by query name.
ORACLES: dict[str, str] = {
    "harmonize_editions": HARMONIZE_EDITIONS_SQL,
    "refresh_one_edition": REFRESH_ONE_EDITION_SQL,
    "catalog_table": CATALOG_TABLE_SQL,
    "respondents_by_edition": RESPONDENTS_BY_EDITION_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "daily_submissions": DAILY_SUBMISSIONS_SQL,
    "top_roles": TOP_ROLES_SQL,
    "seniority_by_edition": SENIORITY_BY_EDITION_SQL,
    "high_pay_volume": HIGH_PAY_VOLUME_SQL,
    "high_pay_rate": HIGH_PAY_RATE_SQL,
    "gender_by_edition": GENDER_BY_EDITION_SQL,
    "gender_by_seniority": GENDER_BY_SENIORITY_SQL,
    "top_languages": TOP_LANGUAGES_SQL,
    "top_clouds": TOP_CLOUDS_SQL,
    "genai_by_edition": GENAI_BY_EDITION_SQL,
    "genai_by_seniority": GENAI_BY_SENIORITY_SQL,
    "region_by_edition": REGION_BY_EDITION_SQL,
    "work_model_by_edition": WORK_MODEL_BY_EDITION_SQL,
    "gender_crosstab": GENDER_CROSSTAB_SQL,
    "salary_band_share": SALARY_BAND_SHARE_SQL,
    "high_pay_gap_by_seniority": HIGH_PAY_GAP_BY_SENIORITY_SQL,
    "high_pay_rate_by_region": HIGH_PAY_RATE_BY_REGION_SQL,
    "language_reach": LANGUAGE_REACH_SQL,
    "top_languages_by_edition": TOP_LANGUAGES_BY_EDITION_SQL,
    "language_pairs": LANGUAGE_PAIRS_SQL,
    "cloud_by_role": CLOUD_BY_ROLE_SQL,
    "genai_by_role": GENAI_BY_ROLE_SQL,
    "work_model_by_seniority": WORK_MODEL_BY_SENIORITY_SQL,
    "seniority_by_region": SENIORITY_BY_REGION_SQL,
    "ethnicity_by_edition": ETHNICITY_BY_EDITION_SQL,
    "education_by_seniority": EDUCATION_BY_SENIORITY_SQL,
    "gender_by_seniority_by_edition": GENDER_BY_SENIORITY_BY_EDITION_SQL,
    "seniority_share_change": SENIORITY_SHARE_CHANGE_SQL,
    "role_rank_by_edition": ROLE_RANK_BY_EDITION_SQL,
    "normalized_top_roles": NORMALIZED_TOP_ROLES_SQL,
    "answer_variants": ANSWER_VARIANTS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "age_outliers": AGE_OUTLIERS_SQL,
    "age_profile": AGE_PROFILE_SQL,
    "respondents_cube": RESPONDENTS_CUBE_SQL,
    "state_region_conflicts": STATE_REGION_CONFLICTS_SQL,
    "impute_region": IMPUTE_REGION_SQL,
    "multi_select_audit": MULTI_SELECT_AUDIT_SQL,
    "redact_comments": REDACT_COMMENTS_SQL,
    "comment_top_words": COMMENT_TOP_WORDS_SQL,
    "ingest_answer_events": INGEST_ANSWER_EVENTS_SQL,
    "quarantine_answer_events": QUARANTINE_ANSWER_EVENTS_SQL,
    "latest_answers": LATEST_ANSWERS_SQL,
    "pulse_wide_responses": PULSE_WIDE_RESPONSES_SQL,
    "pulse_completion_funnel": PULSE_COMPLETION_FUNNEL_SQL,
    "pulse_dropoff": PULSE_DROPOFF_SQL,
    "pulse_hourly_activity": PULSE_HOURLY_ACTIVITY_SQL,
    "pulse_sessions": PULSE_SESSIONS_SQL,
    "pulse_time_to_complete": PULSE_TIME_TO_COMPLETE_SQL,
    "pulse_speeders": PULSE_SPEEDERS_SQL,
    "pulse_late_events": PULSE_LATE_EVENTS_SQL,
    "pulse_answer_counts": PULSE_ANSWER_COUNTS_SQL,
    "pulse_answer_revisions": PULSE_ANSWER_REVISIONS_SQL,
    "pulse_top_languages": PULSE_TOP_LANGUAGES_SQL,
    "pulse_device_mix": PULSE_DEVICE_MIX_SQL,
    "pulse_vs_latest_seniority": PULSE_VS_LATEST_SENIORITY_SQL,
}

# --- single building blocks ------------------------------------------------

PARQUET_SCAN_SQL = "SELECT * FROM wave_2024"
UNION_EDITIONS_SQL = HARMONIZE_EDITIONS_SQL
PARTITIONED_SINK_SQL = CATALOG_TABLE_SQL
PARTITIONED_SCAN_SQL = with_unified(f"SELECT * FROM unified WHERE {LATEST}")
FILTER_EDITION_SQL = PARTITIONED_SCAN_SQL
FILTER_ANSWERED_SQL = with_unified("SELECT * FROM unified WHERE job_role IS NOT NULL")
FILTER_NON_BLANK_SQL = with_unified(f"SELECT * FROM unified WHERE {filled('job_role')}")
FILTER_CATEGORIES_SQL = with_unified(f"SELECT * FROM unified WHERE {TWO_GENDERS}")
FILTER_MARKERS_SQL = with_unified(f"SELECT * FROM unified WHERE {HIGH_PAY}")
FILTER_MIN_SUPPORT_SQL = with_unified(
    f"""
SELECT job_role, count(*) AS n, count(*) FILTER (WHERE {HIGH_PAY}) AS hits
FROM unified WHERE job_role IS NOT NULL GROUP BY job_role
HAVING count(*) >= 10 AND count(*) FILTER (WHERE {HIGH_PAY}) > 0
"""
)
CLASSIFY_ANSWER_SQL = with_unified(
    f"SELECT edition, respondent_id, genai_usage, {GENAI_STATUS} AS status FROM unified WHERE genai_usage IS NOT NULL"
)
EXPLODE_CHOICES_SQL = with_unified(
    f"SELECT edition, respondent_id, unnest({pieces('clouds')}) AS piece FROM unified WHERE clouds IS NOT NULL"
)
COUNT_BY_SQL = with_unified("SELECT job_role AS label, count(*) AS n FROM unified GROUP BY job_role")
COUNT_BY_PAIR_SQL = with_unified("SELECT edition AS grp, seniority AS category, count(*) AS n FROM unified GROUP BY ALL")
CONDITIONAL_COUNT_SQL = with_unified(
    f"""
SELECT edition, job_role, count(*) AS n, count(*) FILTER (WHERE {HIGH_PAY}) AS hits
FROM unified WHERE job_role IS NOT NULL GROUP BY edition, job_role
"""
)
INCIDENCE_RATE_SQL = with_unified(
    f"""
SELECT edition, seniority, count(*) AS n, count(*) FILTER (WHERE {HIGH_PAY}) AS hits,
       100.0::DOUBLE * count(*) FILTER (WHERE {HIGH_PAY}) / count(*) AS pct
FROM unified WHERE seniority IS NOT NULL GROUP BY edition, seniority
HAVING count(*) >= 10 AND count(*) FILTER (WHERE {HIGH_PAY}) >= 1
"""
)
SHARE_WITHIN_SQL = with_unified(dense_share("edition", "education", filled("education")))
SELECT_CATEGORIES_SQL = with_unified(
    dense_share("region", "seniority", f"{filled('region')} AND {filled('seniority')}").replace(
        "SELECT g.grp, c.category,", ", dense AS (SELECT g.grp, c.category,", 1
    )
    + """)
SELECT grp, category, n, pct,
       CAST(CASE category WHEN 'Júnior' THEN 1 WHEN 'Pleno' THEN 2 WHEN 'Sênior' THEN 3
            WHEN 'Especialista/Staff+' THEN 4 END AS INTEGER) AS position
FROM dense WHERE category IN ('Júnior', 'Pleno', 'Sênior', 'Especialista/Staff+')
"""
)
TOP_K_SQL = with_unified(
    """
, counts AS (SELECT state AS label, count(*) AS n FROM unified WHERE state IS NOT NULL GROUP BY state)
SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank, label, n
FROM counts ORDER BY n DESC, label LIMIT 10
"""
)
RANK_HIGHLIGHT_SQL = with_unified(ranking("education", "unified", f"{LATEST} AND {filled('education')}", 3))
FORMAT_PERCENT_SQL = with_unified(
    dense_share("edition", "region", filled("region")).replace(
        "SELECT g.grp, c.category,", ", dense AS (SELECT g.grp, c.category,", 1
    )
    + """)
SELECT grp, category, n, pct, replace(printf('%.1f', pct), '.', ',') || '%' AS label FROM dense
"""
)
FORMAT_COUNT_SQL = with_unified(
    "SELECT edition, count(*) AS n, replace(format('{:,}', count(*)), ',', '.') AS label FROM unified GROUP BY edition"
)
SHARE_LABELS_SQL = with_unified(
    dense_share("edition", "seniority", filled("seniority")).replace(
        "SELECT g.grp, c.category,", ", dense AS (SELECT g.grp, c.category,", 1
    )
    + """)
SELECT grp, category, n, pct, CASE WHEN pct >= 6 THEN printf('%.0f', pct) || '%' ELSE '' END AS label FROM dense
"""
)

ORACLES.update(
    {
        "parquet_scan": PARQUET_SCAN_SQL,
        "union_editions": UNION_EDITIONS_SQL,
        "partitioned_sink": PARTITIONED_SINK_SQL,
        "partitioned_scan": PARTITIONED_SCAN_SQL,
        "filter_edition": FILTER_EDITION_SQL,
        "filter_answered": FILTER_ANSWERED_SQL,
        "filter_non_blank": FILTER_NON_BLANK_SQL,
        "filter_categories": FILTER_CATEGORIES_SQL,
        "filter_markers": FILTER_MARKERS_SQL,
        "filter_min_support": FILTER_MIN_SUPPORT_SQL,
        "classify_answer": CLASSIFY_ANSWER_SQL,
        "explode_choices": EXPLODE_CHOICES_SQL,
        "count_by": COUNT_BY_SQL,
        "count_by_pair": COUNT_BY_PAIR_SQL,
        "conditional_count": CONDITIONAL_COUNT_SQL,
        "incidence_rate": INCIDENCE_RATE_SQL,
        "share_within": SHARE_WITHIN_SQL,
        "select_categories": SELECT_CATEGORIES_SQL,
        "top_k": TOP_K_SQL,
        "rank_highlight": RANK_HIGHLIGHT_SQL,
        "format_percent": FORMAT_PERCENT_SQL,
        "format_count": FORMAT_COUNT_SQL,
        "share_labels": SHARE_LABELS_SQL,
    }
)

# --- deduplicated and pulse-extended unified rows --------------------------

_TIMED_EXPORTS = "\nUNION ALL\n".join(
    f"""SELECT *, {_submission_time(ts)} AS submitted_at FROM (
  SELECT * FROM ({UNIFIED_ROWS_SQL}) WHERE edition = '{e}') u
  POSITIONAL JOIN (SELECT {ts} FROM {t}) w"""
    for e, t, _, ts, _ in _EXPORTS
)

_TEXT_ORDER = ", ".join(
    f"CAST({c} AS VARCHAR) DESC NULLS LAST"
    for c in (
        "respondent_id", "age", "gender", "ethnicity", "state", "region", "education", "job_role", "seniority",
        "salary_band", "work_model", "genai_usage", "languages", "clouds", "edition",
    )
)

DEDUPE_RESPONDENTS_SQL = f"""
WITH timed AS ({_TIMED_EXPORTS})
SELECT respondent_id, age, gender, ethnicity, state, region, education, job_role, seniority, salary_band,
       work_model, genai_usage, languages, clouds, edition
FROM timed WHERE respondent_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY edition, respondent_id ORDER BY submitted_at DESC NULLS LAST, {_TEXT_ORDER}) = 1
"""

APPEND_PULSE_TO_UNIFIED_SQL = PULSE_WIDE_RESPONSES_SQL.replace(
    "SELECT s.respondent_token, s.started_at, s.submitted,", ", wide AS (SELECT s.respondent_token, s.started_at, s.submitted,", 1
) + """)
SELECT respondent_token AS respondent_id,
       CASE WHEN regexp_full_match(q1a, '[0-9]{1,3}') THEN CAST(q1a AS INTEGER) END AS age,
       q1b AS gender, CAST(NULL AS VARCHAR) AS ethnicity, q1i AS state, CAST(NULL AS VARCHAR) AS region,
       CAST(NULL AS VARCHAR) AS education, q2f AS job_role, q2g AS seniority, q2h AS salary_band,
       q2q AS work_model, q4j AS genai_usage, q4c AS languages, q4e AS clouds, 'pulse_2026' AS edition
FROM wide WHERE submitted
"""

ORACLES.update({"dedupe_respondents": DEDUPE_RESPONDENTS_SQL, "append_pulse_to_unified": APPEND_PULSE_TO_UNIFIED_SQL})

# --- answers outside the unified schema ------------------------------------

EXPERIENCE_BY_SENIORITY_SQL = """
WITH answers AS (
  SELECT '2023' AS edition, nivel AS seniority, tempo_de_experiencia AS answer FROM wave_2023
  UNION ALL SELECT '2024', p2_g_nivel, p2_i_tempo_de_experiencia_na_area_de_dados FROM wave_2024
  UNION ALL SELECT '2025_2026', p2_g_nivel, p2_i_tempo_de_experiencia_na_area_de_dados FROM wave_2025_2026)
""" + dense_share(
    "edition || chr(0) || seniority", "answer", f"{filled('seniority')} AND {filled('answer')}", source="answers"
).replace(
    "SELECT g.grp, c.category,", ", dense AS (SELECT g.grp, c.category,", 1
) + """)
SELECT split_part(grp, chr(0), 1) AS edition, split_part(grp, chr(0), 2) AS seniority, category AS experience, n, pct
FROM dense
"""

DISABILITY_SHARE_BY_EDITION_SQL = """
WITH answers AS (
  SELECT '2023' AS edition, pcd AS answer FROM wave_2023
  UNION ALL SELECT '2024', p1_d_pcd FROM wave_2024
  UNION ALL SELECT '2025_2026', p1_d_pcd FROM wave_2025_2026)
""" + dense_share("edition", "answer", filled("answer"), source="answers")

IDEAL_VS_CURRENT_WORK_MODEL_SQL = """
WITH answers AS (
  SELECT p2_q_modelo_de_trabalho_atual AS work_model, p2_r_modelo_de_trabalho_ideal AS answer FROM wave_2025_2026)
""" + dense_share("work_model", "answer", f"{filled('work_model')} AND {filled('answer')}", source="answers").replace(
    "SELECT g.grp, c.category,", ", dense AS (SELECT g.grp, c.category,", 1
) + """)
SELECT grp AS current, category AS ideal, n, pct FROM dense
"""

ORACLES.update(
    {
        "experience_by_seniority": EXPERIENCE_BY_SENIORITY_SQL,
        "disability_share_by_edition": DISABILITY_SHARE_BY_EDITION_SQL,
        "ideal_vs_current_work_model": IDEAL_VS_CURRENT_WORK_MODEL_SQL,
    }
)
