"""Reconcile the fact table with the landed history.

Weekly runs miss answers to windows that closed before they were fetched, and a load done
twice leaves facts twice. What the table should hold follows from the history: an answer
label counts once for every submission in which a respondent chose it for a question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from survey_mart.functions.conversions import fold
from survey_mart.operators.flatten import flatten_submissions
from survey_mart.plans import model
from survey_mart.plans.store import LOAD_ID, TableStore, fixed
from survey_mart.settings import LoadSettings

ANSWER = ["respondent_key", "question_key", "label"]


def _same_answer(a: DataFrame, b: DataFrame):
    return ((a["respondent_key"] == b["respondent_key"]) & (a["question_key"] == b["question_key"])
            & a["label"].eqNullSafe(b["label"]))


def fact_differences(landed: DataFrame, dim_survey: DataFrame, dim_question: DataFrame, dim_respondent: DataFrame,
                     facts: DataFrame, settings: LoadSettings) -> DataFrame:
    """Answers of the landed history that the fact table holds too often or not often enough.

    One row per respondent, question and folded label with the copies before and after a
    repair, and the label's ``spelling`` for facts to add. Re-sent submissions and repeated
    dimension rows count once. Facts without a counterpart in the history are not judged.
    """
    due = model.fact_rows(flatten_submissions(landed), dim_survey, dim_question, dim_respondent, settings,
                          as_of=None, carry=["id"])
    due = due.groupBy("respondent_key", "question_key", fold("response_orig").alias("label")).agg(
        F.count_distinct("id").alias("copies_after"), F.min("response_orig").alias("spelling"))
    held = facts.groupBy("respondent_key", "question_key", fold("response_orig").alias("label")).agg(
        F.count(F.lit(1)).alias("held"))
    before = F.coalesce("held", F.lit(0))
    return due.join(held, _same_answer(due, held), "left").where(before != F.col("copies_after")).select(
        *[due[c] for c in ANSWER], before.alias("copies_before"), "copies_after", "spelling")


def repaired_facts(facts: DataFrame, differences: DataFrame) -> DataFrame:
    """``facts`` (with load ids) with copies added or taken away until every difference is settled.

    Only answers held too often are gathered and numbered; the earliest loads' copies stay.
    """
    facts = facts.withColumn("label", fold("response_orig"))
    surplus = differences.where("copies_before > copies_after")
    order = Window.partitionBy(*[facts[c] for c in ANSWER]).orderBy(F.asc_nulls_first(LOAD_ID), "response_orig")
    columns = [facts[c] for c in ("respondent_key", "question_key", "response_orig", LOAD_ID)]
    untouched = facts.join(surplus, _same_answer(facts, surplus), "left_anti").select(*columns)
    kept = (facts.join(surplus, _same_answer(facts, surplus)).withColumn("_copy", F.row_number().over(order))
            .where("_copy <= copies_after").select(*columns))
    missing = differences.where("copies_after > copies_before").select(
        "respondent_key", "question_key", F.col("spelling").alias("response_orig"), F.lit(None).cast("string").alias(LOAD_ID),
        F.explode(F.sequence(F.lit(1), F.col("copies_after") - F.col("copies_before"))).alias("_copy")).drop("_copy")
    return untouched.unionByName(kept).unionByName(missing)


def repair_facts(store: TableStore, landed: DataFrame, settings: LoadSettings) -> DataFrame:
    """Repair the store's fact table in one step; returns what differed. A second repair finds nothing."""
    found = fixed(fact_differences(landed, store.read("dim_survey"), store.read("dim_question"),
                                   store.read("dim_respondent"), store.read("fact_response"), settings))
    store.replace("fact_response", repaired_facts(store.read("fact_response", with_load_id=True), found))
    return found.drop("spelling")
