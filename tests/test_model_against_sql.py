"""The staging and model jobs return the rows their plain-SQL statements state."""

import pytest

from support import assert_same, duckdb_over
from survey_mart import jobs
from survey_mart.operators import flatten_sql
from survey_mart.plans import model_sql

CASES = [
    ("flatten_responses", flatten_sql.STAGING_SQL),
    ("flatten_keep_empty", flatten_sql.STAGING_KEEP_EMPTY_SQL),
    ("incremental_cursor", model_sql.LATEST_RESPONSE_SQL),
    ("dim_survey", model_sql.NEW_SURVEYS_SQL),
    ("dim_survey_by_name", model_sql.NEW_SURVEYS_BY_NAME_SQL),
    ("dim_respondent", model_sql.NEW_RESPONDENTS_SQL),
    ("dim_response_item", model_sql.NEW_RESPONSE_ITEMS_SQL),
    ("dim_question", model_sql.NEW_QUESTIONS_SQL),
    ("fact_response", model_sql.RECENT_FACTS_SQL),
    ("fact_backfill", model_sql.ALL_FACTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(getattr(jobs, job)(spark, folder), duckdb_over(folder), sql)
