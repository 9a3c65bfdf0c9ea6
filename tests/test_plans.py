"""Physical plans of the batch jobs: no cartesian products, nested loops or per-row Python."""

import contextlib
import io
import re

import pytest

from survey_mart import jobs
from survey_mart.plans import reports

BATCH_JOBS = [
    "flatten_responses", "flatten_keep_empty", "incremental_cursor", "dim_survey",
    "dim_survey_by_name", "dim_respondent", "dim_response_item", "dim_question",
    "fact_response", "fact_backfill", "survey_lookup", "survey_window_conflicts",
    "unloadable_questions", "unmatched_respondents", "roster_placement",
    "overlapping_grade_bands", "case_twin_participants", "untyped_response_items",
    "orphan_facts", "duplicate_facts", "favorable_rate_by_question", "response_distribution",
    "participation_by_window", "participation_rate_by_school", "favorable_rate_by_subgroup",
    "domain_scores", "favorable_trend_by_question", "needs_assistance_followup",
    "comments_export", "multi_select_counts", "skip_rate_by_question",
    "approx_distinct_respondents", "approx_value_quantiles", "stratified_sample_submissions",
    "source_after_filter", "source_survey_filter", "page_row_counts", "land_feed_pages",
    "feed_page_counts", "feed_run_page_count", "validate_feed_submissions",
    "dedupe_resent_submissions", "common_question_keys", "stale_respondent_attributes",
    "surrogate_keys", "infer_response_type",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_cross_product_or_row_python(spark, small, name):
    plan = plan_of(getattr(jobs, name)(spark, small))
    assert "Scan parquet" in plan
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plans a {bad}"


def test_fact_filter_reaches_below_the_unnesting(spark, small):
    plan = plan_of(jobs.fact_response(spark, small))
    scan_filter = plan.split("(2) Filter")[1].split("\n\n")[0]
    assert "pulse_window_end_date" in scan_filter


def test_fact_lookups_are_broadcast_hash_joins(spark, small):
    plan = plan_of(jobs.fact_response(spark, small))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "BroadcastNestedLoopJoin" not in plan


def test_facts_never_broadcast_the_respondents(spark, small):
    plan = plan_of(jobs.fact_response(spark, small))
    assert "SortMergeJoin" in plan


def test_new_respondents_never_broadcast_the_roster_or_the_respondents(spark, small):
    assert plan_of(jobs.dim_respondent(spark, small)).count("SortMergeJoin Inner") + plan_of(
        jobs.dim_respondent(spark, small)).count("SortMergeJoin LeftAnti") >= 2


def test_pages_are_parsed_after_they_are_dealt_over_tasks(spark, small):
    plan = plan_of(jobs.land_feed_pages(spark, small))
    assert plan.index("from_json") > plan.rindex("RoundRobinPartitioning")


def test_select_all_answers_are_grouped_in_the_given_number_of_tasks(spark, small):
    plan = plan_of(reports.multi_select_counts(jobs.staging_of(spark, small), 37))
    assert re.search(r"hashpartitioning\(id#\d+, 37\), REPARTITION_BY_NUM", plan)


def test_scans_read_only_the_fields_a_job_uses(spark, small):
    plan = plan_of(jobs.dim_respondent(spark, small))
    landed_scan = [line for line in plan.splitlines()
                   if line.startswith("ReadSchema") and "participant_id" in line][0]
    assert "choices" in landed_scan
    for unused in ("comment", "stem", "email", "needs_assistance"):
        assert unused not in landed_scan, unused
