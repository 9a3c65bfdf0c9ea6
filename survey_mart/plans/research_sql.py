"""Plain SQL for the research extract without its pseudonyms, used to test it."""

EXTRACT_WITHOUT_PERSON_SQL = """
WITH traits AS (
    SELECT r.respondent_key, s.school_year, min(r.grade) AS grade, min(r.gender) AS gender, min(r.race) AS race
    FROM dim_respondent r JOIN dim_survey s ON s.survey_key = r.survey_key
    GROUP BY ALL
), answers AS (
    SELECT f.respondent_key, s.school_year, t.grade, t.gender, t.race, q.domain, q.question, f.response_orig
    FROM fact_response f
    JOIN dim_question q ON q.question_key = f.question_key
    JOIN dim_survey s ON s.survey_key = q.survey_key
    JOIN traits t ON t.respondent_key = f.respondent_key AND t.school_year IS NOT DISTINCT FROM s.school_year
    WHERE EXISTS (SELECT 1 FROM dim_respondent r
                  WHERE r.respondent_key = f.respondent_key AND r.survey_key = q.survey_key)
), profiles AS (
    SELECT school_year, grade, gender, race, count(DISTINCT respondent_key) >= 10 AS common
    FROM answers GROUP BY ALL
)
SELECT a.school_year, CASE WHEN p.common THEN a.grade END AS grade, CASE WHEN p.common THEN a.gender END AS gender,
       CASE WHEN p.common THEN a.race END AS race, a.domain, a.question, a.response_orig
FROM answers a JOIN profiles p
  ON p.school_year IS NOT DISTINCT FROM a.school_year AND p.grade IS NOT DISTINCT FROM a.grade
 AND p.gender IS NOT DISTINCT FROM a.gender AND p.race IS NOT DISTINCT FROM a.race"""
