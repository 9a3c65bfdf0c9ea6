"""Question links and respondent staleness return the rows their SQL states."""

import pytest

from support import assert_same, duckdb_over
from survey_mart import jobs
from survey_mart.plans import identity_sql as s

CASES = [
    ("common_question_keys", s.COMMON_QUESTION_KEYS_SQL),
    ("stale_respondent_attributes", s.STALE_RESPONDENT_ATTRIBUTES_SQL),
]


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    df = getattr(jobs, job)(spark, folder)
    assert df.count() > 0
    assert_same(df, duckdb_over(folder), sql)
