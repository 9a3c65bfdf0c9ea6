"""The feed-page jobs return the rows their plain-SQL statements state."""

import pytest

from support import assert_same, duckdb_over
from survey_mart import jobs
from survey_mart.plans import feed_sql as s

CASES = [
    ("land_feed_pages", s.LAND_FEED_PAGES_SQL, ()),
    ("feed_page_counts", s.FEED_PAGE_COUNTS_SQL, ()),
    ("feed_run_page_count", s.FEED_RUN_PAGE_COUNT_SQL, ()),
    ("late_responses", s.LATE_RESPONSES_SQL, ()),
    ("dedupe_resent_submissions", s.DEDUPE_RESENT_SQL, ()),
    ("rejected_feed_pages", s.REJECTED_PAGES_SQL, ()),
]


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0] for c in CASES])
def test_feed_job_matches_sql(spark, data_root, folder_name, job, sql, ignore):
    folder = f"{data_root}/{folder_name}"
    assert_same(getattr(jobs, job)(spark, folder), duckdb_over(folder), sql, ignore)
