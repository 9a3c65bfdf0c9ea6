"""Lookups against the model's small dimensions and the school table.

Survey windows, questions, answer items and schools do not grow with the feed, so
they are joined by broadcast, but only after their row count is checked against
``LoadSettings.broadcast_max_rows``; beyond it the join falls back to Spark's
shuffle join. Text keys are folded (lower case, trailing spaces removed) on both
sides, which keeps each lookup a hash equi-join; participant ids are never folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_mart.functions.conversions import fold, id_to_text, sentiment_flag
from survey_mart.settings import LoadSettings


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for the small
    tables it is meant for and bounded for a table that has outgrown them.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def scoped_surveys(dim_survey: DataFrame, settings: LoadSettings) -> DataFrame:
    """Survey rows of this feed's system and category (other loaders share the table)."""
    return dim_survey.where(
        (F.col("system") == settings.system) & (F.col("category") == settings.category)
    )


def attach_survey_key(rows: DataFrame, dim_survey: DataFrame, settings: LoadSettings,
                      how: str = "left", name: str = "pulse_name",
                      end: str = "pulse_window_end_date") -> DataFrame:
    """Add ``survey_key`` by survey name (folded) and window end.

    ``how='left'`` keeps rows without a survey (``survey_key`` NULL); a pair that
    matches two survey rows gives two rows.
    """
    surveys = scoped_surveys(dim_survey, settings).select(
        "survey_key", fold("name").alias("_sv_name"), F.col("window_end").alias("_sv_end")
    )
    surveys = broadcast_if_small(surveys, settings.broadcast_max_rows)
    cond = (fold(rows[name]) == surveys["_sv_name"]) & (rows[end] == surveys["_sv_end"])
    return rows.join(surveys, cond, how).drop("_sv_name", "_sv_end")


def excluded_flag(school_id: Column, settings: LoadSettings) -> Column:
    """True for excluded schools, False for others, NULL without a school."""
    ids = list(settings.excluded_school_ids)
    if not ids:
        return F.when(school_id.isNotNull(), F.lit(False))
    return F.when(school_id.isNotNull(), school_id.isin(ids))


def place_students(students: DataFrame, schools: DataFrame, settings: LoadSettings,
                   how: str = "left") -> DataFrame:
    """Roster rows with the schools on their campus whose grade band holds their grade.

    Bands are inclusive at both ends. With ``how='left'`` a student with no such
    school keeps one row with the school columns NULL; overlapping bands give one
    row per school. Adds ``school_id``, ``school_name`` and ``excluded``.
    """
    sch = schools.select(
        "school_id", "school_name", F.col("campus_key").alias("_sc_campus"),
        F.col("low_grade").alias("_sc_low"), F.col("high_grade").alias("_sc_high"),
    )
    sch = broadcast_if_small(sch, settings.broadcast_max_rows)
    cond = (
        (students["campus_key"] == sch["_sc_campus"])
        & (students["grade_number"] >= sch["_sc_low"])
        & (students["grade_number"] <= sch["_sc_high"])
    )
    placed = students.join(sch, cond, how).drop("_sc_campus", "_sc_low", "_sc_high")
    return placed.withColumn("excluded", excluded_flag(F.col("school_id"), settings))


def eligible_placements(students: DataFrame, schools: DataFrame,
                        settings: LoadSettings) -> DataFrame:
    """Placed roster rows in schools not excluded from respondent loads."""
    return place_students(students, schools, settings, how="inner").where(~F.col("excluded"))


def attach_roster(rows: DataFrame, placements: DataFrame, display_id: str = "display_id",
                  how: str = "inner") -> DataFrame:
    """Join rows to roster placements: the student number's decimal text equals ``student_id``.

    The roster grows with the district, so this is a shuffle join on the id text.
    """
    keyed = rows.withColumn("_roster_id", id_to_text(F.col(display_id)))
    return keyed.join(placements.hint("merge"), keyed["_roster_id"] == placements["student_id"], how).drop(
        "_roster_id"
    )


def typed_items(dim_response_item: DataFrame, settings: LoadSettings) -> DataFrame:
    """Answer-scale items keyed for lookup: folded label, sentiment and scale type."""
    items = dim_response_item.select(
        fold("response_orig").alias("_it_label"),
        F.col("sentiment").alias("_it_sentiment"),
        F.col("response_type").alias("item_type"),
        F.col("value").alias("item_value"),
    )
    return broadcast_if_small(items, settings.broadcast_max_rows)


def attach_items_by_sentiment(rows: DataFrame, items: DataFrame, how: str = "inner",
                              choice: str = "choice",
                              favorable: str = "responses_is_favorable") -> DataFrame:
    """Join rows to items with the same folded label and sentiment; NULL sentiment never matches."""
    cond = (fold(rows[choice]) == items["_it_label"]) & (
        sentiment_flag(rows[favorable]) == items["_it_sentiment"]
    )
    return rows.join(items, cond, how).drop("_it_label", "_it_sentiment")


def apply_scale_overrides(question_id: Column, looked_up: Column,
                          settings: LoadSettings) -> Column:
    """Scale type of a question: a configured override for its id, else the looked-up type."""
    out = looked_up
    for qid, scale in sorted(settings.scale_overrides.items(), reverse=True):
        out = F.when(question_id == F.lit(qid), F.lit(scale)).otherwise(out)
    return out
