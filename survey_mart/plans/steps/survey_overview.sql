-- The site's surveys of one school year with their questions, respondents and facts.
WITH chosen AS (
    SELECT survey_key, name, window_end
    FROM dim_survey
    WHERE system = 'PulseApp' AND category = 'Pulse' AND school_year = :school_year
),
asked AS (
    SELECT survey_key, question_key, count(*) AS copies
    FROM dim_question
    WHERE survey_key IN (SELECT survey_key FROM chosen)
    GROUP BY survey_key, question_key
),
answered AS (
    SELECT question_key, count(*) AS facts
    FROM fact_response
    GROUP BY question_key
),
questions AS (
    SELECT survey_key, sum(copies) AS questions, sum(facts) AS facts
    FROM asked LEFT JOIN answered USING (question_key)
    GROUP BY survey_key
),
respondents AS (
    SELECT survey_key, count(DISTINCT respondent_key) AS respondents
    FROM dim_respondent
    WHERE survey_key IN (SELECT survey_key FROM chosen)
    GROUP BY survey_key
)
SELECT survey_key, name, window_end,
       coalesce(questions, 0) AS questions,
       coalesce(respondents, 0) AS respondents,
       coalesce(facts, 0) AS facts
FROM chosen
LEFT JOIN questions USING (survey_key)
LEFT JOIN respondents USING (survey_key)
