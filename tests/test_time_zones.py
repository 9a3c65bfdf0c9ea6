"""Results do not depend on the session time zone: run times are wall-clock values."""

from collections import Counter

import pytest

from survey_mart import jobs


@pytest.mark.parametrize("name", ["fact_response", "needs_assistance_followup",
                                  "flatten_responses", "purge_recent"])
def test_same_rows_in_another_session_zone(spark, small, name):
    def bag():
        return Counter(tuple(r) for r in getattr(jobs, name)(spark, small).collect())

    in_utc = bag()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = bag()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == elsewhere
