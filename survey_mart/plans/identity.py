"""Which participant ids belong to one person, and stable keys for new model rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_mart.functions.conversions import text_to_long
from survey_mart.functions.keys import content_key, content_render
from survey_mart.operators.components import connected_components
from survey_mart.operators.lookups import place_students
from survey_mart.plans import model
from survey_mart.settings import LoadSettings


def respondent_identity_groups(landed: DataFrame) -> DataFrame:
    """Participant ids linked through a shared student number or e-mail, as groups.

    ``group_id`` is the least participant id of the group (binary order),
    ``group_size`` its number of ids; an id without links is a group of one.
    """
    rows = landed.where(F.col("participant_id").isNotNull())
    nodes = rows.select(F.col("participant_id").alias("node")).distinct()
    number = text_to_long("display_id")
    email = F.lower(F.trim("email"))
    by_number = rows.where(number.isNotNull()).select(
        F.col("participant_id").alias("node"), F.concat(F.lit("n:"), number.cast("string")).alias(
            "key"))
    by_email = rows.where(email.isNotNull() & (email != "")).select(
        F.col("participant_id").alias("node"), F.concat(F.lit("e:"), email).alias("key"))
    groups = connected_components(nodes, by_number.unionByName(by_email))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("participant_id"), F.col("component").alias("group_id"), "group_size")


def surrogate_keys(staging: DataFrame, dim_survey: DataFrame, dim_response_item: DataFrame,
                   dim_question: DataFrame, settings: LoadSettings) -> DataFrame:
    """Keys of this load's new survey rows and of the new question rows that follow them.

    ``natural`` is the row's other columns in the injective rendering the key hashes.
    """
    surveys = model.new_surveys(staging, dim_survey, settings).checkpoint(eager=True)
    extended = dim_survey.unionByName(surveys)
    questions = model.new_questions(staging, extended, dim_response_item, dim_question, settings)
    return surveys.select(
        F.lit("survey").alias("kind"),
        content_render(*model.DIM_SURVEY_COLUMNS[1:]).alias("natural"),
        F.col("survey_key").alias("surrogate_key"),
    ).unionByName(questions.select(
        F.lit("question").alias("kind"),
        content_render(*model.DIM_QUESTION_COLUMNS[1:]).alias("natural"),
        F.col("question_key").alias("surrogate_key"),
    ))


COMMON_QUESTION_PREFIX = "cq_"


def common_question_keys(dim_question: DataFrame) -> DataFrame:
    """A key shared by the rows of one question asked in several survey windows.

    Rows with the same question text (case and trailing spaces ignored) and scale
    type share ``common_question_key``; ``windows`` counts their distinct survey
    keys, so trends can follow a question across windows without matching text.
    """
    keyed = dim_question.select("question_key", "survey_key", "response_type",
                                F.lower(F.rtrim("question")).alias("_text"))
    groups = keyed.groupBy("_text", "response_type").agg(
        F.countDistinct("survey_key").alias("windows"))
    groups = groups.withColumn("common_question_key",
                               content_key(COMMON_QUESTION_PREFIX, "_text", "response_type"))
    return keyed.join(groups, [keyed["_text"].eqNullSafe(groups["_text"]),
                               keyed["response_type"].eqNullSafe(groups["response_type"])]).select(
        "question_key", "common_question_key", "windows")


# Roster attributes copied onto a respondent row when it is first loaded.
ROSTER_ATTRIBUTES = ["grade", "gender", "race", "frl", "ell", "sped"]


def stale_respondent_attributes(dim_respondent: DataFrame, students: DataFrame,
                                schools: DataFrame, settings: LoadSettings) -> DataFrame:
    """Respondent rows whose frozen attributes no longer match the current roster.

    A respondent row keeps the roster values of its first load. Rows with a
    student number still on the roster are compared with every current placement
    of that student (roster row, and school by campus and grade band): a row is
    stale when no placement matches its school and all six attributes (NULLs
    equal). ``changed`` lists what differs from the closest placement (fewest
    differences, then the least school id, a missing school last). One row per
    distinct respondent row.
    """
    placed = place_students(students, schools, settings, how="left").select(
        F.col("student_id").alias("_sid"), F.col("school_id").alias("_school_id"),
        *[F.col(a).alias(f"_now_{a}") for a in ROSTER_ATTRIBUTES])
    row_cols = dim_respondent.columns
    rows = dim_respondent.where(F.col("local_id").isNotNull())
    pairs = rows.join(placed, F.col("local_id").cast("string") == F.col("_sid"))
    compared = [("school_id", F.col("school_id"), F.col("_school_id"))] + [
        (a, F.col(a), F.col(f"_now_{a}")) for a in ROSTER_ATTRIBUTES]
    diffs = F.filter(F.array(*[F.when(~old.eqNullSafe(new), F.lit(name))
                               for name, old, new in compared]), lambda x: x.isNotNull())
    best = pairs.withColumn("_diffs", diffs).groupBy(*row_cols).agg(F.min(F.struct(
        F.size("_diffs").alias("n"), F.col("_school_id").isNull().alias("no_school"),
        F.col("_school_id").alias("school"), F.col("_diffs").alias("changed"))).alias("_b"))
    return best.where(F.col("_b.n") > 0).select(
        "respondent_key", "survey_key", "local_id", "school_id",
        F.col("_b.changed").alias("changed"))
