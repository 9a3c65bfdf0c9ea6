"""The hand-worked six-submission feed loads to the rows worked out by hand."""

from collections import Counter

from pyspark.sql import functions as F

import fixtures as fx
from survey_mart.operators.flatten import flatten_submissions
from survey_mart.plans import model, runs
from survey_mart.plans.store import TableStore


def test_staging_rows_and_cursor(spark):
    staging = flatten_submissions(fx.landed(spark))
    assert staging.count() == 9
    assert flatten_submissions(fx.landed(spark), keep_empty=True).count() == 11
    cur = model.latest_response(staging).first()
    assert str(cur["next_after"]) == "2024-02-01"
    assert cur["next_after_text"] == "2024-02-01"


def test_first_load_gives_hand_worked_rows(spark):
    store = TableStore.fresh(spark, "golden")
    store.seed(fx.empty_model(spark))
    store.replace("staging", flatten_submissions(fx.landed(spark)))
    written = runs.load_model(store, store.read("staging"), fx.students(spark), fx.schools(spark),
                              fx.SETTINGS, fx.AS_OF)
    assert written == {"dim_survey": 2, "dim_respondent": 3, "dim_response_item": 2,
                       "dim_question": 3, "fact_response": 4}
    surveys = {r["survey_key"]: r["name"] for r in store.read("dim_survey").collect()}
    people = Counter((r["respondent_key"], surveys[r["survey_key"]], r["school_id"])
                     for r in store.read("dim_respondent").collect())
    assert people == Counter({("aB1", "Winter", 1): 1, ("Ab1", "Winter", 2): 1,
                              ("aB1", "Fall", 1): 1})
    items = store.read("dim_response_item").where(F.col("response_type").isNull()).collect()
    assert sorted(r["response_orig"] for r in items) == ["Art", "Music"]
    assert all(r["sentiment"] is None for r in items)
    questions = {r["question_key"]: (surveys[r["survey_key"]], r["question"], r["response_type"])
                 for r in store.read("dim_question").collect()}
    assert sorted(questions.values()) == [("Fall", "safe", "Likert-Agreement"),
                                          ("Winter", "alone", "Likert-Agreement-Reverse"),
                                          ("Winter", "safe", "Likert-Agreement")]
    facts = Counter((r["respondent_key"], questions[r["question_key"]][1], r["response_orig"])
                    for r in store.read("fact_response").collect())
    assert facts == Counter({("aB1", "safe", "Agree"): 1, ("aB1", "alone", "Neutral"): 1,
                             ("Ab1", "safe", "Disagree"): 1, ("Ab1", "alone", "Agree"): 1})


def test_second_load_adds_only_facts_unless_load_id_repeats(spark):
    store = TableStore.fresh(spark, "golden-twice")
    store.seed(fx.empty_model(spark))
    store.replace("staging", flatten_submissions(fx.landed(spark)))
    args = (store.read("staging"), fx.students(spark), fx.schools(spark), fx.SETTINGS, fx.AS_OF)
    runs.load_model(store, *args)
    again = runs.load_model(store, *args)
    assert again == {"dim_survey": 0, "dim_respondent": 0, "dim_response_item": 0,
                     "dim_question": 0, "fact_response": 4}
    assert store.read("fact_response").count() == 8
    keyed = TableStore.fresh(spark, "golden-keyed")
    keyed.seed(fx.empty_model(spark))
    keyed.replace("staging", flatten_submissions(fx.landed(spark)))
    kargs = (keyed.read("staging"), fx.students(spark), fx.schools(spark), fx.SETTINGS, fx.AS_OF)
    runs.load_model(keyed, *kargs, load_id="w1")
    runs.load_model(keyed, *kargs, load_id="w1")
    assert keyed.counts() == {"dim_survey": 2, "dim_respondent": 3, "dim_response_item": 12,
                              "dim_question": 3, "fact_response": 4}


def test_bound_is_strict_and_late_names_get_no_survey(spark):
    staging = flatten_submissions(fx.landed(spark))
    m = fx.empty_model(spark)
    # With the run a week after the Winter window closed, no window is recent enough.
    store = TableStore.fresh(spark, "golden-late")
    store.seed(m)
    store.replace("staging", staging)
    from datetime import datetime
    written = runs.load_model(store, store.read("staging"), fx.students(spark), fx.schools(spark),
                              fx.SETTINGS, datetime(2024, 2, 9, 0, 0, 0))
    assert written["fact_response"] == 0
    # A second survey ending on a loaded end date is never added by a later run.
    late = fx.submission("r7", ("Spring Check", "2024-01-22", "2024-02-02", "7003"), "aB1",
                         "1001", "2024-01-30 09:00:00", [fx.answer("101", ["Agree"], "true")])
    later = flatten_submissions(spark.createDataFrame([late], fx.schemas.LANDED_SUBMISSION))
    assert model.new_surveys(later, store.read("dim_survey"), fx.SETTINGS).count() == 0
