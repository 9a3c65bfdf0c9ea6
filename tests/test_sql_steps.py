"""A stored SQL step sees the store's tables, named parameters and the school-year function."""

from datetime import datetime

import fixtures as fx
from survey_mart.operators.flatten import flatten_submissions
from survey_mart.plans import model
from survey_mart.plans.sql_steps import run_sql_step
from survey_mart.plans.store import TableStore


def test_stored_survey_step_matches_the_dataframe_builder(spark):
    store = TableStore.fresh(spark, "sql-step")
    store.seed(fx.empty_model(spark))
    store.replace("staging", flatten_submissions(fx.landed(spark)))
    statement = """
        SELECT min(pulse_name) AS name, school_year(pulse_window_end_date) AS school_year,
               pulse_window_end_date AS window_end
        FROM staging
        WHERE pulse_window_end_date > :cutoff
        GROUP BY lower(rtrim(pulse_name)), pulse_window_end_date"""
    rows = run_sql_step(spark, store, statement, fx.SETTINGS,
                        {"cutoff": datetime(2023, 1, 1)}).collect()
    built = model.new_surveys(store.read("staging"), store.read("dim_survey"), fx.SETTINGS)
    assert sorted((r["name"], r["school_year"]) for r in rows) == sorted(
        (r["name"], r["school_year"]) for r in built.collect())
    assert {r["school_year"] for r in rows} == {2024}
