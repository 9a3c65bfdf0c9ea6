"""The model loads written as plain SQL (DuckDB dialect), for comparison in tests.

Each statement reads the landed ``pulse_responses`` table and the model and lookup
tables under their own names and states the rows the matching builder in
``plans.model`` returns, keys included, with the default ``LoadSettings``.
"""

from __future__ import annotations

from datetime import datetime

from survey_mart.operators.flatten_sql import fold_sql as f
from survey_mart.operators.flatten_sql import with_staging
from survey_mart.settings import LoadSettings

_D = LoadSettings()


def render_sql(*cols: str) -> str:
    """The injective row rendering used for content keys (see ``functions.keys``)."""
    parts = [
        f"CASE WHEN {c} IS NULL THEN 'n;' ELSE 'v' || length(CAST({c} AS VARCHAR)) || ':' "
        f"|| CAST({c} AS VARCHAR) || ';' END"
        for c in cols
    ]
    return " || ".join(parts)


def key_sql(prefix: str, *cols: str) -> str:
    return f"'{prefix}' || sha256({render_sql(*cols)})"


def scoped_surveys_sql(s: LoadSettings = _D) -> str:
    return (f"SELECT survey_key, {f('name')} AS fname, window_end FROM dim_survey "
            f"WHERE system = '{s.system}' AND category = '{s.category}'")


def placements_sql(s: LoadSettings = _D) -> str:
    """Roster rows placed in a school that is not excluded."""
    excluded = ", ".join(str(i) for i in s.excluded_school_ids) or "NULL"
    return f"""SELECT st.*, sc.school_id, sc.school_name FROM students st
    JOIN schools sc ON sc.campus_key = st.campus_key
     AND st.grade_number >= sc.low_grade AND st.grade_number <= sc.high_grade
    WHERE sc.school_id NOT IN ({excluded})"""


def new_surveys_sql(s: LoadSettings = _D, by_name: bool = False) -> str:
    name_match = f" AND {f('d.name')} = {f('c.name')}" if by_name else ""
    return with_staging(f""",
cand AS (
    SELECT min(pulse_name) AS name, min(pulse_respondent_type) AS audience,
           pulse_window_start_date AS window_start, pulse_window_end_date AS window_end
    FROM staging
    GROUP BY {f('pulse_name')}, {f('pulse_respondent_type')},
             pulse_window_start_date, pulse_window_end_date
),
new AS (
    SELECT c.name, c.audience, '{s.system}' AS system,
           CAST(year(c.window_end) + CASE WHEN month(c.window_end) >= {s.school_year_start_month}
                THEN 1 ELSE 0 END AS INTEGER) AS school_year,
           c.window_start, c.window_end, 0 AS currently_active, '{s.category}' AS category
    FROM cand c
    WHERE NOT EXISTS (SELECT 1 FROM dim_survey d WHERE d.system = '{s.system}'
                      AND d.window_end = c.window_end{name_match})
)
SELECT {key_sql('sv_', 'name', 'audience', 'system', 'school_year', 'window_start',
                'window_end', 'currently_active', 'category')} AS survey_key, *
FROM new""")


def new_respondents_sql(s: LoadSettings = _D) -> str:
    return with_staging(f""", sv AS ({scoped_surveys_sql(s)}),
placed AS ({placements_sql(s)}),
rows AS (
    SELECT st.participant_id, sv.survey_key, st.pulse_respondent_type, st.display_id,
           p.school_name, p.school_id, p.grade, p.gender, p.race, p.frl, p.ell, p.sped
    FROM staging st
    LEFT JOIN sv ON {f('st.pulse_name')} = sv.fname AND st.pulse_window_end_date = sv.window_end
    JOIN placed p ON p.student_id = CAST(st.display_id AS VARCHAR)
)
SELECT DISTINCT participant_id AS respondent_key, survey_key, CAST(NULL AS VARCHAR) AS language,
       school_name AS school, pulse_respondent_type AS audience, grade, gender, race, frl,
       CAST(NULL AS VARCHAR) AS lgbt, ell, sped, school_id, display_id AS local_id
FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM dim_respondent d
                  WHERE d.respondent_key = r.participant_id AND d.survey_key = r.survey_key)""")


def new_response_items_sql() -> str:
    return with_staging(f"""
SELECT CAST(NULL AS VARCHAR) AS response_type, min(choice) AS response_orig, sentiment, value
FROM (SELECT choice, CAST(responses_is_favorable AS INTEGER) AS sentiment, number AS value
      FROM staging WHERE choice IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM dim_response_item d
                  WHERE {f('d.response_orig')} = {f('c.choice')})
GROUP BY {f('choice')}, sentiment, value""")


def question_rows_sql(s: LoadSettings = _D) -> str:
    """CTEs ``sv`` and ``qrows``: answers typed by the items people picked."""
    override = "i.response_type"
    for qid, scale in sorted(s.scale_overrides.items()):
        override = f"CASE WHEN st.responses_question_id = {qid} THEN '{scale}' ELSE {override} END"
    return f""", sv AS ({scoped_surveys_sql(s)}),
qrows AS (
    SELECT sv.survey_key, st.pulse_window_id, st.responses_question_id, st.responses_stem,
           st.responses_dimension, {override} AS response_type
    FROM staging st
    LEFT JOIN sv ON {f('st.pulse_name')} = sv.fname AND st.pulse_window_end_date = sv.window_end
    JOIN dim_response_item i ON {f('i.response_orig')} = {f('st.choice')}
     AND i.sentiment = CAST(st.responses_is_favorable AS INTEGER)
    WHERE i.response_type IS NOT NULL
      AND lower(i.response_type) NOT LIKE '%{s.rejected_type_pattern.lower()}%'
)"""


def new_questions_sql(s: LoadSettings = _D) -> str:
    return with_staging(question_rows_sql(s) + f""",
new AS (
    SELECT survey_key, min(responses_stem) AS question, min(responses_dimension) AS domain,
           '{s.department}' AS department, response_type,
           CAST(NULL AS VARCHAR) AS common_question_key, CAST(NULL AS VARCHAR) AS question_cleaned
    FROM qrows r
    WHERE NOT EXISTS (SELECT 1 FROM dim_question q WHERE q.survey_key = r.survey_key
                      AND {f('q.question')} = {f('r.responses_stem')})
    GROUP BY survey_key, {f('responses_stem')}, {f('responses_dimension')}, response_type
)
SELECT {key_sql('qn_', 'survey_key', 'question', 'domain', 'department', 'response_type',
                'common_question_key', 'question_cleaned')} AS question_key, *
FROM new""")


def fact_rows_sql(s: LoadSettings = _D, as_of: datetime | None = datetime(2024, 6, 9, 6)) -> str:
    where = ""
    if as_of is not None and s.lookback is not None:
        cutoff = as_of - s.lookback
        where = f"WHERE st.pulse_window_end_date > TIMESTAMP '{cutoff:%Y-%m-%d %H:%M:%S}'"
    return with_staging(f""", sv AS ({scoped_surveys_sql(s)})
SELECT r.respondent_key, q.question_key, st.choice AS response_orig
FROM staging st
JOIN sv ON {f('st.pulse_name')} = sv.fname AND st.pulse_window_end_date = sv.window_end
JOIN dim_question q ON {f('q.question')} = {f('st.responses_stem')} AND q.survey_key = sv.survey_key
JOIN dim_respondent r ON r.respondent_key = st.participant_id AND r.survey_key = sv.survey_key
{where}""")


def fact_differences_sql(s: LoadSettings = _D) -> str:
    """Answers whose number of facts differs from the submissions that gave them."""
    return with_staging(f""", sv AS ({scoped_surveys_sql(s)}), due AS (
    SELECT r.respondent_key, q.question_key, {f('st.choice')} AS label, count(DISTINCT st.id) AS copies_after
    FROM staging st
    JOIN sv ON {f('st.pulse_name')} = sv.fname AND st.pulse_window_end_date = sv.window_end
    JOIN dim_question q ON {f('q.question')} = {f('st.responses_stem')} AND q.survey_key = sv.survey_key
    JOIN dim_respondent r ON r.respondent_key = st.participant_id AND r.survey_key = sv.survey_key
    GROUP BY ALL
), held AS (
    SELECT respondent_key, question_key, {f('response_orig')} AS label, count(*) AS n FROM fact_response GROUP BY ALL
)
SELECT d.respondent_key, d.question_key, d.label, coalesce(h.n, 0) AS copies_before, d.copies_after
FROM due d LEFT JOIN held h ON h.respondent_key = d.respondent_key AND h.question_key = d.question_key
 AND h.label IS NOT DISTINCT FROM d.label
WHERE coalesce(h.n, 0) <> d.copies_after""")


LATEST_RESPONSE_SQL = with_staging("""
SELECT max(responded_at) AS latest_responded_at,
       CAST(CAST(max(responded_at) AS DATE) + INTERVAL 1 DAY AS DATE) AS next_after,
       strftime(CAST(max(responded_at) AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d') AS next_after_text
FROM staging""")

NEW_SURVEYS_SQL = new_surveys_sql()
NEW_SURVEYS_BY_NAME_SQL = new_surveys_sql(by_name=True)
NEW_RESPONDENTS_SQL = new_respondents_sql()
NEW_RESPONSE_ITEMS_SQL = new_response_items_sql()
NEW_QUESTIONS_SQL = new_questions_sql()
RECENT_FACTS_SQL = fact_rows_sql()
ALL_FACTS_SQL = fact_rows_sql(as_of=None)
FACT_DIFFERENCES_SQL = fact_differences_sql()
