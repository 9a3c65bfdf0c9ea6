"""The data-quality checks written as plain SQL (DuckDB dialect), for comparison in tests."""

from __future__ import annotations

from survey_mart.operators.flatten_sql import fold_sql as f
from survey_mart.operators.flatten_sql import with_staging
from survey_mart.plans.model_sql import new_questions_sql, scoped_surveys_sql
from survey_mart.settings import LoadSettings

_D = LoadSettings()
_EXCLUDED = ", ".join(str(i) for i in _D.excluded_school_ids)

SURVEY_LOOKUP_SQL = with_staging(f""", sv AS ({scoped_surveys_sql()}),
pairs AS (SELECT pulse_name, pulse_window_end_date, count(*) AS staging_rows
          FROM staging GROUP BY ALL)
SELECT p.pulse_name, p.pulse_window_end_date, sv.survey_key, p.staging_rows
FROM pairs p LEFT JOIN sv ON {f('p.pulse_name')} = sv.fname
                         AND p.pulse_window_end_date = sv.window_end""")

SURVEY_WINDOW_CONFLICTS_SQL = with_staging(f""",
g AS (SELECT pulse_window_end_date AS window_end, {f('pulse_name')} AS fname,
             min(pulse_name) AS name, count(DISTINCT id) AS submissions
      FROM staging GROUP BY 1, 2),
e AS (SELECT window_end, count(DISTINCT fname) AS surveys_on_date FROM g GROUP BY 1)
SELECT g.window_end, g.name, e.surveys_on_date,
       EXISTS (SELECT 1 FROM dim_survey d WHERE d.system = '{_D.system}'
               AND d.window_end = g.window_end AND {f('d.name')} = g.fname) AS loaded,
       EXISTS (SELECT 1 FROM dim_survey d WHERE d.system = '{_D.system}'
               AND d.window_end = g.window_end) AS end_known,
       g.submissions
FROM g JOIN e ON g.window_end IS NOT DISTINCT FROM e.window_end
WHERE e.surveys_on_date >= 2""")

UNLOADABLE_QUESTIONS_SQL = with_staging(f""", sv AS ({scoped_surveys_sql()}),
rows AS (
    SELECT st.pulse_window_id, {f('st.responses_stem')} AS fstem, st.responses_stem,
           st.responses_question_id, sv.survey_key,
           EXISTS (SELECT 1 FROM dim_response_item i WHERE i.response_type IS NOT NULL
                   AND {f('i.response_orig')} = {f('st.choice')}
                   AND i.sentiment = CAST(st.responses_is_favorable AS INTEGER)) AS typed
    FROM staging st
    LEFT JOIN sv ON {f('st.pulse_name')} = sv.fname AND st.pulse_window_end_date = sv.window_end
),
fresh AS (SELECT survey_key, question FROM ({new_questions_sql()})),
loaded AS (SELECT survey_key, {f('question')} AS fq FROM dim_question
           UNION SELECT survey_key, {f('question')} FROM fresh),
open_rows AS (
    SELECT * FROM rows r
    WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.survey_key = r.survey_key AND l.fq = r.fstem)
)
SELECT pulse_window_id, min(responses_stem) AS stem, min(responses_question_id) AS question_id,
       CASE WHEN max(survey_key) IS NULL THEN 'no_survey'
            WHEN NOT bool_or(typed) THEN 'no_typed_item'
            ELSE 'reverse_only' END AS reason,
       count(*) AS staging_rows
FROM open_rows GROUP BY pulse_window_id, fstem""")

UNMATCHED_RESPONDENTS_SQL = with_staging(f""",
placed AS (SELECT st.student_id, sc.school_id FROM students st
           LEFT JOIN schools sc ON sc.campus_key = st.campus_key
            AND st.grade_number >= sc.low_grade AND st.grade_number <= sc.high_grade),
status AS (SELECT student_id, bool_or(school_id IS NOT NULL) AS placed,
                  bool_or(school_id IS NOT NULL AND school_id NOT IN ({_EXCLUDED})) AS eligible
           FROM placed GROUP BY student_id),
ranked AS (
    SELECT s.participant_id, s.pulse_window_id, s.pulse_respondent_type,
           CASE WHEN s.display_id IS NULL THEN 0 WHEN t.student_id IS NULL THEN 1
                WHEN NOT t.placed THEN 2 WHEN NOT t.eligible THEN 3 ELSE 4 END AS rk
    FROM staging s LEFT JOIN status t ON t.student_id = CAST(s.display_id AS VARCHAR)
)
SELECT participant_id, pulse_window_id, min(pulse_respondent_type) AS audience,
       ['no_student_number', 'not_on_roster', 'no_school', 'excluded_school'][min(rk) + 1] AS reason
FROM ranked GROUP BY participant_id, pulse_window_id HAVING max(rk) < 4""")

ROSTER_PLACEMENT_SQL = f"""
SELECT st.student_id, st.campus_key, st.grade_number, sc.school_id, sc.school_name,
       CASE WHEN sc.school_id IS NULL THEN NULL ELSE sc.school_id IN ({_EXCLUDED}) END AS excluded
FROM students st
LEFT JOIN schools sc ON sc.campus_key = st.campus_key
 AND st.grade_number >= sc.low_grade AND st.grade_number <= sc.high_grade"""

OVERLAPPING_GRADE_BANDS_SQL = """
SELECT st.student_id, count(DISTINCT sc.school_id) AS schools,
       list_sort(list_distinct(list(sc.school_id))) AS school_ids
FROM students st
JOIN schools sc ON sc.campus_key = st.campus_key
 AND st.grade_number >= sc.low_grade AND st.grade_number <= sc.high_grade
GROUP BY st.student_id HAVING count(DISTINCT sc.school_id) >= 2"""

CASE_TWIN_PARTICIPANTS_SQL = """
WITH ids AS (SELECT DISTINCT participant_id FROM pulse_responses WHERE participant_id IS NOT NULL),
pairs AS (SELECT a.participant_id AS id_a, b.participant_id AS id_b FROM ids a
          JOIN ids b ON lower(a.participant_id) = lower(b.participant_id)
          AND a.participant_id < b.participant_id)
SELECT p.id_a, p.id_b,
       (SELECT count(DISTINCT x.pulse_window_id) FROM pulse_responses x
        WHERE x.participant_id = p.id_a AND x.pulse_window_id IN
          (SELECT y.pulse_window_id FROM pulse_responses y WHERE y.participant_id = p.id_b))
       AS windows_together
FROM pairs p"""

UNTYPED_RESPONSE_ITEMS_SQL = with_staging(f"""
SELECT min(choice) AS label, count(*) AS staging_rows,
       count(DISTINCT responses_question_id) AS questions
FROM staging s
WHERE NOT EXISTS (SELECT 1 FROM dim_response_item i WHERE i.response_type IS NOT NULL
                  AND {f('i.response_orig')} = {f('s.choice')})
GROUP BY {f('choice')}""")

ORPHAN_FACTS_SQL = """
SELECT f.respondent_key, f.question_key, f.response_orig,
       CASE WHEN q.question_key IS NULL THEN 'question' ELSE 'respondent' END AS missing
FROM fact_response f
LEFT JOIN dim_question q ON q.question_key = f.question_key
WHERE q.question_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM dim_respondent r
                  WHERE r.respondent_key = f.respondent_key AND r.survey_key = q.survey_key)"""

DUPLICATE_FACTS_SQL = """
SELECT respondent_key, question_key, response_orig, count(*) AS copies
FROM fact_response GROUP BY ALL HAVING count(*) >= 2"""

