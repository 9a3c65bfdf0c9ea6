"""The reports return the rows their plain-SQL statements state."""

import pytest

from support import assert_same, duckdb_over
from survey_mart import jobs
from survey_mart.plans import reports_sql as r

CASES = [
    ("favorable_rate_by_question", r.FAVORABLE_RATE_BY_QUESTION_SQL),
    ("response_distribution", r.RESPONSE_DISTRIBUTION_SQL),
    ("participation_by_window", r.PARTICIPATION_BY_WINDOW_SQL),
    ("participation_rate_by_school", r.PARTICIPATION_RATE_BY_SCHOOL_SQL),
    ("favorable_rate_by_subgroup", r.FAVORABLE_RATE_BY_SUBGROUP_SQL),
    ("domain_scores", r.DOMAIN_SCORES_SQL),
    ("favorable_trend_by_question", r.FAVORABLE_TREND_BY_QUESTION_SQL),
    ("needs_assistance_followup", r.NEEDS_ASSISTANCE_FOLLOWUP_SQL),
    ("comments_export", r.COMMENTS_EXPORT_SQL),
    ("multi_select_counts", r.MULTI_SELECT_COUNTS_SQL),
    ("skip_rate_by_question", r.SKIP_RATE_BY_QUESTION_SQL),
    ("source_after_filter", r.RESPONDED_ON_OR_AFTER_SQL),
    ("source_survey_filter", r.OF_SURVEY_SQL),
    ("page_row_counts", r.PAGE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(getattr(jobs, job)(spark, folder), duckdb_over(folder), sql)
