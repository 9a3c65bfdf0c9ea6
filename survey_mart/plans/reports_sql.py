"""The reports written as plain SQL (DuckDB dialect), for comparison in tests."""

from __future__ import annotations

from survey_mart.operators.flatten_sql import long_sql, timestamp_sql, with_staging
from survey_mart.operators.flatten_sql import fold_sql as f
from survey_mart.settings import LoadSettings

_D = LoadSettings()
_EXCLUDED = ", ".join(str(i) for i in _D.excluded_school_ids)

# Facts with their question and item flags (CTE body).
_RATED = f"""rated AS (
    SELECT fr.respondent_key, fr.question_key, fr.response_orig, q.survey_key, q.question,
           q.domain, q.response_type,
           EXISTS (SELECT 1 FROM dim_response_item i WHERE i.response_type = q.response_type
                   AND {f('i.response_orig')} = {f('fr.response_orig')}) AS rated,
           EXISTS (SELECT 1 FROM dim_response_item i WHERE i.response_type = q.response_type
                   AND {f('i.response_orig')} = {f('fr.response_orig')} AND i.sentiment = 1)
               AS favorable,
           (SELECT min(i.value) FROM dim_response_item i WHERE i.response_type = q.response_type
                   AND {f('i.response_orig')} = {f('fr.response_orig')}) AS score
    FROM fact_response fr JOIN dim_question q ON q.question_key = fr.question_key
)"""

_RATES = """rates AS (
    SELECT question_key, survey_key, question, count(*) AS responses,
           count(*) FILTER (WHERE rated) AS rated,
           count(*) FILTER (WHERE rated AND favorable) AS favorable,
           CASE WHEN count(*) FILTER (WHERE rated) > 0 THEN
             (count(*) FILTER (WHERE rated AND favorable))::DOUBLE
             / count(*) FILTER (WHERE rated) END AS rate
    FROM rated GROUP BY question_key, survey_key, question
)"""

FAVORABLE_RATE_BY_QUESTION_SQL = f"WITH {_RATED}, {_RATES} SELECT * FROM rates"

RESPONSE_DISTRIBUTION_SQL = """
SELECT q.question_key, q.survey_key, q.question, fr.response_orig, count(*) AS answers,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY q.question_key) AS share
FROM fact_response fr JOIN dim_question q ON q.question_key = fr.question_key
GROUP BY q.question_key, q.survey_key, q.question, fr.response_orig"""

PARTICIPATION_BY_WINDOW_SQL = f"""
SELECT {long_sql('pulse_window_id')} AS pulse_window_id, min(pulse_name) AS pulse_name,
       count(DISTINCT id) AS submissions, count(DISTINCT participant_id) AS participants,
       count(DISTINCT id) FILTER (WHERE responses IS NULL OR len(responses) = 0) AS empty,
       min({timestamp_sql('responded_at')}) AS first_response,
       max({timestamp_sql('responded_at')}) AS last_response
FROM pulse_responses GROUP BY 1"""

PARTICIPATION_RATE_BY_SCHOOL_SQL = """
WITH r AS (SELECT survey_key, school_id, count(DISTINCT respondent_key) AS respondents
           FROM dim_respondent WHERE school_id IS NOT NULL GROUP BY ALL),
e AS (SELECT sc.school_id, count(DISTINCT st.student_id) AS enrolled FROM students st
      JOIN schools sc ON sc.campus_key = st.campus_key
       AND st.grade_number >= sc.low_grade AND st.grade_number <= sc.high_grade GROUP BY ALL)
SELECT r.survey_key, r.school_id, r.respondents, coalesce(e.enrolled, 0) AS enrolled,
       CASE WHEN coalesce(e.enrolled, 0) > 0 THEN r.respondents::DOUBLE / e.enrolled END AS rate
FROM r LEFT JOIN e ON e.school_id = r.school_id"""

FAVORABLE_RATE_BY_SUBGROUP_SQL = f"""
WITH {_RATED},
j AS (SELECT rt.rated, rt.favorable, rt.survey_key, r.grade, r.gender, r.race, r.frl, r.ell, r.sped
      FROM rated rt JOIN dim_respondent r
        ON r.respondent_key = rt.respondent_key AND r.survey_key = rt.survey_key),
long AS (
    SELECT survey_key, 'grade' AS attribute, grade AS value, rated, favorable FROM j
    UNION ALL SELECT survey_key, 'gender', gender, rated, favorable FROM j
    UNION ALL SELECT survey_key, 'race', race, rated, favorable FROM j
    UNION ALL SELECT survey_key, 'frl', frl, rated, favorable FROM j
    UNION ALL SELECT survey_key, 'ell', ell, rated, favorable FROM j
    UNION ALL SELECT survey_key, 'sped', sped, rated, favorable FROM j)
SELECT survey_key, attribute, value, count(*) FILTER (WHERE rated) AS rated,
       count(*) FILTER (WHERE rated AND favorable) AS favorable,
       CASE WHEN count(*) FILTER (WHERE rated) > 0 THEN
         (count(*) FILTER (WHERE rated AND favorable))::DOUBLE / count(*) FILTER (WHERE rated)
       END AS rate
FROM long GROUP BY ALL"""

DOMAIN_SCORES_SQL = f"""
WITH {_RATED}
SELECT survey_key, domain, avg(score) AS mean_value, count(*) AS scored,
       count(DISTINCT respondent_key) AS respondents
FROM rated WHERE score IS NOT NULL GROUP BY ALL"""

FAVORABLE_TREND_BY_QUESTION_SQL = f"""
WITH {_RATED}, {_RATES},
pts AS (SELECT r.*, s.name, s.window_end FROM rates r
        LEFT JOIN dim_survey s ON s.survey_key = r.survey_key WHERE r.rated > 0)
SELECT question_key,
       min(name) OVER (PARTITION BY {f('name')}, {f('question')}) AS name,
       min(question) OVER (PARTITION BY {f('name')}, {f('question')}) AS question,
       window_end, rate,
       lag(rate) OVER w AS previous_rate, rate - lag(rate) OVER w AS change
FROM pts
WINDOW w AS (PARTITION BY {f('name')}, {f('question')}
             ORDER BY window_end, survey_key, question_key)"""

NEEDS_ASSISTANCE_FOLLOWUP_SQL = f"""
WITH asks AS (
    SELECT participant_id, id, {timestamp_sql('responded_at')} AS ts,
           {long_sql('display_id')} AS num
    FROM pulse_responses WHERE lower(trim(needs_assistance)) = 'true'),
win AS (SELECT * FROM asks WHERE ts >= TIMESTAMP '2025-05-18 06:00:00'
                             AND ts < TIMESTAMP '2025-06-01 06:00:00'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY ts DESC, id, num) AS n,
                  count(DISTINCT id) OVER (PARTITION BY participant_id) AS requests
           FROM win),
sch AS (SELECT st.student_id, min(sc.school_name) AS school_name FROM students st
        JOIN schools sc ON sc.campus_key = st.campus_key
         AND st.grade_number >= sc.low_grade AND st.grade_number <= sc.high_grade
        WHERE sc.school_id NOT IN ({_EXCLUDED}) GROUP BY st.student_id)
SELECT r.participant_id, r.ts AS last_request, r.id, r.requests, r.num AS display_id,
       sch.school_name
FROM ranked r LEFT JOIN sch ON sch.student_id = CAST(r.num AS VARCHAR) WHERE r.n = 1"""

COMMENTS_EXPORT_SQL = f"""
WITH a AS (SELECT p.*, unnest(p.responses) AS ans FROM pulse_responses p),
rows AS (
    SELECT id, {long_sql('ans.question_id')} AS question_id,
           {long_sql('pulse_window_id')} AS pulse_window_id, ans.stem AS stem,
           ans.comment AS comment,
           CASE WHEN lower(trim(ans.comment_share_name)) = 'true' THEN participant_id END
               AS participant_id,
           {timestamp_sql('responded_at')} AS responded_at, fetched_at, page_no
    FROM a WHERE regexp_matches(ans.comment, '[^ \\t\\n\\r\\f\\x0B]'))
SELECT id, question_id, pulse_window_id, stem, comment, participant_id, responded_at
FROM (SELECT *, row_number() OVER (PARTITION BY id, question_id
        ORDER BY fetched_at DESC, page_no DESC, comment, stem, participant_id) AS n FROM rows)
WHERE n = 1"""

MULTI_SELECT_COUNTS_SQL = with_staging(f""",
ans AS (SELECT DISTINCT id, responses_question_id, choice FROM staging),
per_q AS (SELECT responses_question_id, max(n) AS most, count(*) AS answers
          FROM (SELECT id, responses_question_id, count(DISTINCT {f('choice')}) AS n FROM ans GROUP BY ALL)
          GROUP BY ALL)
SELECT a.responses_question_id AS question_id, {f('a.choice')} AS label,
       min(a.choice) AS option, count(DISTINCT a.id) AS answers,
       count(DISTINCT a.id)::DOUBLE / min(q.answers) AS share
FROM ans a JOIN per_q q ON q.responses_question_id IS NOT DISTINCT FROM a.responses_question_id
WHERE q.most >= 2
GROUP BY 1, 2""")

SKIP_RATE_BY_QUESTION_SQL = f"""
WITH a AS (SELECT pulse_window_id, unnest(responses) AS ans FROM pulse_responses)
SELECT {long_sql('pulse_window_id')} AS pulse_window_id,
       {long_sql('ans.question_id')} AS question_id, count(*) AS answers,
       count(*) FILTER (WHERE lower(trim(ans.skipped)) = 'true') AS skipped,
       (count(*) FILTER (WHERE lower(trim(ans.skipped)) = 'true'))::DOUBLE / count(*) AS rate
FROM a GROUP BY 1, 2"""

_RAW_COLUMNS = """id, pulse_id, pulse_name, pulse_window_id, pulse_window_number,
    pulse_window_start_date, pulse_window_end_date, pulse_respondent_type, email, state_id,
    district_id, display_id, participant_id, responded_at, needs_assistance,
    needs_assistance_asked, CAST(CASE WHEN responses IS NOT NULL THEN len(responses) END AS INTEGER)
    AS response_count, page_no, fetched_at"""

RESPONDED_ON_OR_AFTER_SQL = f"""
SELECT {_RAW_COLUMNS} FROM pulse_responses
WHERE {timestamp_sql('responded_at')} >= TIMESTAMP '2025-01-06 00:00:00'"""

OF_SURVEY_SQL = f"""
SELECT {_RAW_COLUMNS} FROM pulse_responses WHERE {long_sql('pulse_id')} = 12"""

PAGE_ROW_COUNTS_SQL = """
SELECT fetched_at, page_no, count(*) AS submissions,
       coalesce(sum((SELECT coalesce(sum(len(coalesce(x.choices, []))), 0)
                     FROM unnest(responses) AS t(x))), 0) AS staging_rows,
       count(*) FILTER (WHERE responses IS NULL OR len(responses) = 0) AS empty_submissions
FROM pulse_responses GROUP BY ALL"""


