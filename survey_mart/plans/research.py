"""Data for research: weights against non-response, and an extract that identifies nobody."""

from __future__ import annotations

import secrets

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_mart.operators.lookups import broadcast_if_small
from survey_mart.plans.store import create_text, fixed, path_exists
from survey_mart.settings import LoadSettings

TRAITS = ["grade", "gender", "race"]


def person_traits(dim_respondent: DataFrame, dim_survey: DataFrame) -> DataFrame:
    """One row per respondent and school year, each trait the smallest known one of that year's rows."""
    years = dim_survey.select("survey_key", "school_year").distinct()
    return dim_respondent.where("respondent_key is not null").join(years, "survey_key").groupBy(
        "respondent_key", "school_year").agg(*[F.min(t).alias(t) for t in TRAITS])


def _same_profile(a: DataFrame, b: DataFrame) -> Column:
    same = a["school_year"].eqNullSafe(b["school_year"])
    for trait in TRAITS:
        same &= a[trait].eqNullSafe(b[trait])
    return same


def fitted_weights(cells: pd.DataFrame, rounds: int) -> np.ndarray:
    """Weights of one year's groups by iterative proportional fitting.

    ``cells`` has each group's ``people`` and, for every trait, its value and the value's
    ``<trait>_target``; values without a target keep their weight in that trait's step.
    """
    people, weight = cells["people"].to_numpy(float), np.ones(len(cells))
    steps = []
    for trait in TRAITS:
        target = cells[f"{trait}_target"].fillna(0).to_numpy(float)
        groups, value = np.unique(cells[trait].fillna("").to_numpy(str), return_inverse=True)
        member = target > 0
        wanted = np.zeros(len(groups))
        wanted[value[member]] = target[member]
        steps.append((member, value, wanted / max(wanted.sum(), 1)))
    for _ in range(rounds):
        for member, value, share in steps:
            held = np.bincount(value[member], (people * weight)[member], len(share))
            weight[member] *= (share * held.sum() / np.where(held > 0, held, 1))[value[member]]
    return weight


def nonresponse_weights(dim_respondent: DataFrame, dim_survey: DataFrame, students: DataFrame,
                        settings: LoadSettings, rounds: int = 50) -> DataFrame:
    """A weight per respondent and school year, so that respondents mirror the district's students.

    Each year's weights are fitted to the roster's numbers of students by grade, gender and
    race in turn; they sum to the year's respondents. The fit works on groups of respondents
    with the same traits, of which there are few however many people answer.
    """
    people = person_traits(dim_respondent, dim_survey).where("school_year is not null")
    cells = people.groupBy("school_year", *TRAITS).agg(F.count(F.lit(1)).alias("people"))
    for trait in TRAITS:
        target = students.where(F.col(trait).isNotNull()).groupBy(F.col(trait).alias("_value")).agg(
            F.count_distinct("student_id").alias(f"{trait}_target"))
        cells = cells.join(target, F.col(trait) == F.col("_value"), "left").drop("_value")

    def fit(year: pd.DataFrame) -> pd.DataFrame:
        year = year.sort_values(TRAITS, na_position="first", ignore_index=True)
        return year[["school_year", *TRAITS]].assign(weight=fitted_weights(year, rounds))

    fitted = fixed(cells.groupBy("school_year").applyInPandas(
        fit, "school_year int, grade string, gender string, race string, weight double"))
    fitted = broadcast_if_small(fitted, settings.broadcast_max_rows)
    return people.join(fitted, _same_profile(people, fitted)).select(people["school_year"], "respondent_key", "weight")


# ---- extract -------------------------------------------------------------------------------------

def create_secret(spark: SparkSession, path: str) -> None:
    """Write a new random secret to a file only its owner may read, unless there is one already."""
    if not path_exists(spark, path):
        create_text(spark, path, secrets.token_hex(32), private=True)


def pseudonym(secret: Column, *parts: Column) -> Column:
    """A name for ``parts`` that cannot be computed without ``secret``: a digest keyed inside and outside."""
    return F.sha2(F.concat(secret, F.sha2(F.concat(secret, F.to_json(F.struct(*parts))), 256)), 256)


def research_extract(facts: DataFrame, dim_question: DataFrame, dim_survey: DataFrame, dim_respondent: DataFrame,
                     secret_path: str, settings: LoadSettings, smallest_group: int = 10) -> DataFrame:
    """Answers for outside researchers, one row per fact of a known question, survey and respondent.

    ``person`` is a pseudonym per respondent and school year. Grade, gender and race are
    withheld together where fewer than ``smallest_group`` people of the extract share them in
    a year. The secret is read from ``secret_path`` while the query runs, so neither plans
    nor logs hold it.
    """
    questions = dim_question.select("question_key", "survey_key", "domain", "question").join(
        dim_survey.select("survey_key", "school_year").distinct(), "survey_key")
    questions = broadcast_if_small(questions, settings.broadcast_max_rows)
    traits = person_traits(dim_respondent, dim_survey)
    years = broadcast_if_small(dim_survey.select("survey_key", "school_year").distinct(), settings.broadcast_max_rows)
    # Everyone's traits next to each of their surveys, so that facts are shuffled once.
    asked = dim_respondent.select("respondent_key", "survey_key").distinct().join(years, "survey_key")
    asked = asked.join(traits, (asked["respondent_key"] == traits["respondent_key"])
                       & asked["school_year"].eqNullSafe(traits["school_year"])).select(
        asked["respondent_key"], asked["survey_key"], *TRAITS)
    rows = facts.join(questions, "question_key").join(asked, ["respondent_key", "survey_key"])
    common = (rows.select("respondent_key", "school_year", *TRAITS).distinct().groupBy("school_year", *TRAITS)
              .agg(F.count(F.lit(1)).alias("_people")).where(F.col("_people") >= smallest_group))
    common = broadcast_if_small(fixed(common), settings.broadcast_max_rows)
    secret = facts.sparkSession.read.text(secret_path).select("value").scalar()
    shown = lambda trait: F.when(F.col("_people").isNotNull(), rows[trait]).alias(trait)
    return rows.join(common, _same_profile(rows, common), "left").select(
        pseudonym(secret, rows["respondent_key"], rows["school_year"]).alias("person"), rows["school_year"],
        *map(shown, TRAITS), "domain", "question", "response_orig")
