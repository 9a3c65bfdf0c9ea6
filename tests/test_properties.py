"""Properties: staging holds one row per choice, and results ignore how input is split."""

from collections import Counter

import pytest

from survey_mart.operators.flatten import flatten_submissions
from survey_mart.plans import feed, model, reports
from survey_mart.settings import LoadSettings
from survey_mart.sources.tables import TableFolder


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_staging_rows_equal_choices(spark, odd):
    landed = TableFolder(spark, odd).pulse_responses
    choices = sum(len(a["choices"] or []) for r in landed.select("responses").collect()
                  for a in (r["responses"] or []) if a is not None)
    assert flatten_submissions(landed).count() == choices


@pytest.mark.parametrize("parts", [1, 13])
def test_results_do_not_depend_on_partitioning(spark, small, parts):
    t = TableFolder(spark, small)
    settings = LoadSettings()

    def outputs(landed):
        staging = flatten_submissions(landed)
        return [
            model.new_surveys(staging, t.dim_survey, settings),
            model.new_respondents(staging, t.dim_survey, t.students, t.schools,
                                  t.dim_respondent, settings),
            model.new_questions(staging, t.dim_survey, t.dim_response_item, t.dim_question,
                                settings),
            model.fact_rows(staging, t.dim_survey, t.dim_question, t.dim_respondent, settings,
                            None),
            reports.comments_export(landed),
            feed.dedupe_resent(landed, t.feed_pages),
        ]

    plain = [bag(df) for df in outputs(t.pulse_responses)]
    split = [bag(df) for df in outputs(t.pulse_responses.repartition(parts))]
    assert plain == split


def test_current_copies_keep_the_chosen_copys_answers(spark, odd):
    t = TableFolder(spark, odd)
    full = {r["id"]: (None if r["responses"] is None else len(r["responses"]), r["fetched_at"])
            for r in feed.current_copies(t.pulse_responses, t.feed_pages).collect()}
    slim = {r["id"]: (r["response_count"], r["fetched_at"])
            for r in feed.current_copies(t.pulse_responses, t.feed_pages, answers=False).collect()}
    assert full == slim


def test_cursor_from_submissions_equals_cursor_from_staging(spark, odd, small):
    for folder in (odd, small):
        landed = TableFolder(spark, folder).pulse_responses
        direct = model.latest_landed_response(landed).first()
        flat = model.latest_response(flatten_submissions(landed)).first()
        assert direct == flat
    empty = TableFolder(spark, small).pulse_responses.where("responses is null")
    assert list(model.latest_landed_response(empty).first()) == [None, None, None]
