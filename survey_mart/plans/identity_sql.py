"""Question links and respondent staleness written as plain SQL (DuckDB dialect), for tests."""

from __future__ import annotations

from survey_mart.plans.model_sql import key_sql

COMMON_QUESTION_KEYS_SQL = f"""
WITH q AS (SELECT question_key, survey_key, lower(rtrim(question, ' ')) AS _text, response_type
           FROM dim_question),
g AS (SELECT _text, response_type, count(DISTINCT survey_key) AS windows,
             {key_sql('cq_', '_text', 'response_type')} AS common_question_key
      FROM q GROUP BY _text, response_type)
SELECT q.question_key, g.common_question_key, g.windows
FROM q JOIN g ON q._text IS NOT DISTINCT FROM g._text
             AND q.response_type IS NOT DISTINCT FROM g.response_type"""

STALE_RESPONDENT_ATTRIBUTES_SQL = """
WITH placed AS (
    SELECT st.student_id, sc.school_id AS p_school, st.grade AS p_grade, st.gender AS p_gender,
           st.race AS p_race, st.frl AS p_frl, st.ell AS p_ell, st.sped AS p_sped
    FROM students st LEFT JOIN schools sc ON sc.campus_key = st.campus_key
     AND st.grade_number >= sc.low_grade AND st.grade_number <= sc.high_grade),
r AS (SELECT DISTINCT * FROM dim_respondent WHERE local_id IS NOT NULL),
pairs AS (
    SELECT r.*, p.p_school,
           list_filter([
               CASE WHEN r.school_id IS DISTINCT FROM p.p_school THEN 'school_id' END,
               CASE WHEN r.grade IS DISTINCT FROM p.p_grade THEN 'grade' END,
               CASE WHEN r.gender IS DISTINCT FROM p.p_gender THEN 'gender' END,
               CASE WHEN r.race IS DISTINCT FROM p.p_race THEN 'race' END,
               CASE WHEN r.frl IS DISTINCT FROM p.p_frl THEN 'frl' END,
               CASE WHEN r.ell IS DISTINCT FROM p.p_ell THEN 'ell' END,
               CASE WHEN r.sped IS DISTINCT FROM p.p_sped THEN 'sped' END], lambda x: x IS NOT NULL)
               AS changed
    FROM r JOIN placed p ON p.student_id = CAST(r.local_id AS VARCHAR)),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY respondent_key, survey_key, language, school, audience, grade, gender, race,
                     frl, lgbt, ell, sped, school_id, local_id
        ORDER BY len(changed), p_school IS NULL, p_school, changed) AS n
    FROM pairs)
SELECT respondent_key, survey_key, local_id, school_id, changed
FROM ranked WHERE n = 1 AND len(changed) > 0"""
