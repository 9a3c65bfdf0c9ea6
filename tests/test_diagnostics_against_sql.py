"""The data-quality checks return the rows their plain-SQL statements state."""

import pytest

from support import assert_same, duckdb_over
from survey_mart import jobs
from survey_mart.plans import diagnostics_sql as d

CASES = [
    ("survey_lookup", d.SURVEY_LOOKUP_SQL),
    ("survey_window_conflicts", d.SURVEY_WINDOW_CONFLICTS_SQL),
    ("unloadable_questions", d.UNLOADABLE_QUESTIONS_SQL),
    ("unmatched_respondents", d.UNMATCHED_RESPONDENTS_SQL),
    ("roster_placement", d.ROSTER_PLACEMENT_SQL),
    ("overlapping_grade_bands", d.OVERLAPPING_GRADE_BANDS_SQL),
    ("case_twin_participants", d.CASE_TWIN_PARTICIPANTS_SQL),
    ("untyped_response_items", d.UNTYPED_RESPONSE_ITEMS_SQL),
    ("orphan_facts", d.ORPHAN_FACTS_SQL),
    ("duplicate_facts", d.DUPLICATE_FACTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(getattr(jobs, job)(spark, folder), duckdb_over(folder), sql)
