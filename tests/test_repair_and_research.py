"""Fact repair, weights against non-response, and the extract for researchers."""

import io
from collections import Counter
from contextlib import redirect_stdout

import pytest

import fixtures as fx
from support import assert_same, duckdb_over
from survey_mart import jobs
from survey_mart.operators.flatten import flatten_submissions
from survey_mart.plans import model_sql, repair, research, runs
from survey_mart.plans.store import TableStore


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_repair_finds_what_sql_finds_and_then_nothing(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    landed = jobs.TableFolder(spark, folder).pulse_responses
    store = jobs.seeded_store(spark, folder)
    before = store.read("fact_response").count()
    found = repair.repair_facts(store, landed, jobs.DEFAULT).cache()
    assert_same(found, duckdb_over(folder), model_sql.FACT_DIFFERENCES_SQL)
    added = found.selectExpr("sum(copies_after - copies_before)").first()[0]
    assert found.count() and store.read("fact_response").count() == before + added
    assert repair.repair_facts(store, landed, jobs.DEFAULT).count() == 0


def test_repair_adds_missing_and_takes_repeated_facts(spark):
    store = TableStore.fresh(spark, "repair")
    store.seed(fx.empty_model(spark))
    store.replace("staging", flatten_submissions(fx.landed(spark)))
    runs.load_model(store, store.read("staging"), fx.students(spark), fx.schools(spark), fx.SETTINGS, None)
    want = Counter(tuple(r) for r in store.read("fact_response").collect())
    facts = sorted(want)
    assert len(facts) == 5 and set(want.values()) == {1}
    # One fact missing, one there three times in two spellings, two that no submission explains.
    a, b = facts[0], facts[1]
    changed = [b, (b[0], b[1], b[2].upper() + " "), b, *facts[2:], ("gone", "q", None), ("gone", "q", None)]
    schema = store.read("fact_response").schema
    store.replace("fact_response", spark.createDataFrame(changed, schema))
    found = {tuple(r) for r in repair.repair_facts(store, fx.landed(spark), fx.SETTINGS).collect()}
    assert found == {(a[0], a[1], a[2].lower(), 0, 1), (b[0], b[1], b[2].lower(), 3, 1)}
    repaired = Counter((r[0], r[1], r[2] and r[2].rstrip().lower()) for r in store.read("fact_response").collect())
    assert repaired == Counter([(x, y, z.lower()) for x, y, z in facts] + [("gone", "q", None)] * 2)


def test_weights_of_a_worked_case(spark):
    surveys = spark.createDataFrame([("s1", 2024), ("s2", 2024), ("s3", None)], "survey_key string, school_year int")
    rows = [("a", "s1", "3", "F", "x"), ("a", "s2", "4", None, "x"), ("b", "s1", "3", "F", "x"), ("c", "s1", "3", "F", "x"),
            ("d", "s2", "3", "M", "x"), ("e", "s1", None, "?", "y"), ("f", "s3", "3", "F", "x"), (None, "s1", "3", "F", "x")]
    respondents = spark.createDataFrame(rows, "respondent_key string, survey_key string, grade string, gender string, race string")
    roster = [(str(k), "3", "FM"[k % 2], "x") for k in range(10)] + [("0", "3", "F", "x"), ("99", "12", None, None)]
    students = spark.createDataFrame(roster, "student_id string, grade string, gender string, race string")
    found = research.nonresponse_weights(respondents, surveys, students, jobs.DEFAULT).collect()
    # As many girls as boys in the roster: three girls share the weight of two people, the one boy has it alone.
    assert {r["respondent_key"]: round(r["weight"], 9) for r in found} == {
        "a": round(2 / 3, 9), "b": round(2 / 3, 9), "c": round(2 / 3, 9), "d": 2.0, "e": 1.0}


def test_weights_meet_the_roster_and_sum_to_the_respondents(spark, odd):
    weights = jobs.nonresponse_weights(spark, odd).cache()
    t = jobs.TableFolder(spark, odd)
    people = research.person_traits(t.dim_respondent, t.dim_survey)
    assert weights.count() == people.where("school_year is not null").count()
    for year in weights.groupBy("school_year").agg({"weight": "sum", "*": "count"}).collect():
        assert abs(year["sum(weight)"] - year["count(1)"]) < 1e-6 * year["count(1)"]
    roster = {r[0]: r[1] for r in t.students.groupBy("race").agg({"student_id": "count"}).collect()}
    shares = {}
    for r in people.join(weights, ["school_year", "respondent_key"]).groupBy("school_year", "race").agg({"weight": "sum"}).collect():
        if roster.get(r["race"]) and r["race"] is not None:
            shares.setdefault(r["school_year"], {})[r["race"]] = r["sum(weight)"]
    distinct = {r[0]: r[1] for r in t.students.selectExpr("race", "student_id").distinct().groupBy("race").count().collect()}
    for found in shares.values():
        for race, weight in found.items():
            assert abs(weight / sum(found.values()) - distinct[race] / sum(distinct[x] for x in found)) < 1e-6
