"""The survey star schema: new rows for four dimensions and the response fact.

Each builder takes staging (see ``operators.flatten``) and the current model
tables and returns only the rows to append. Dimensions are insert-only: a row
is new when its key is not yet in the target (``left_anti``); NULL keys always
count as new. Staging is projected and de-duplicated down to the columns a
dimension needs before any join, so the joins see one row per submission or
answer instead of one per choice. Only the fact keeps choice-level rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_mart.functions.calendar import lookback_cutoff, school_year, wall_clock
from survey_mart.functions.conversions import fold, sentiment_flag, text_to_timestamp
from survey_mart.functions.keys import content_key
from survey_mart.operators.lookups import (
    apply_scale_overrides,
    attach_items_by_sentiment,
    attach_roster,
    attach_survey_key,
    broadcast_if_small,
    eligible_placements,
    typed_items,
)
from survey_mart.settings import LoadSettings

SURVEY_KEY_PREFIX = "sv_"
QUESTION_KEY_PREFIX = "qn_"

DIM_SURVEY_COLUMNS = ["survey_key", "name", "audience", "system", "school_year",
                      "window_start", "window_end", "currently_active", "category"]
DIM_QUESTION_COLUMNS = ["question_key", "survey_key", "question", "domain", "department",
                        "response_type", "common_question_key", "question_cleaned"]
DIM_RESPONDENT_COLUMNS = ["respondent_key", "survey_key", "language", "school", "audience",
                          "grade", "gender", "race", "frl", "lgbt", "ell", "sped",
                          "school_id", "local_id"]


def survey_candidates(staging: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Distinct survey windows of staging; spellings differing in case or trailing spaces merge.

    The distinct runs first, so the shuffle carries one row per spelling and window
    after map-side combining, however many choices staging holds. ``carry`` columns
    (such as a run number) are kept as part of the grouping.
    """
    carry = carry or []
    windows = staging.select(
        *carry, "pulse_name", "pulse_respondent_type", "pulse_window_start_date",
        "pulse_window_end_date",
    ).distinct()
    return windows.groupBy(
        *carry,
        fold("pulse_name").alias("_name"),
        fold("pulse_respondent_type").alias("_audience"),
        F.col("pulse_window_start_date").alias("window_start"),
        F.col("pulse_window_end_date").alias("window_end"),
    ).agg(
        F.min("pulse_name").alias("name"),
        F.min("pulse_respondent_type").alias("audience"),
    )


def survey_rows(cands: DataFrame, settings: LoadSettings,
                carry: list[str] | None = None) -> DataFrame:
    """Survey-dimension rows of survey candidates, keyed by their content."""
    rows = cands.select(
        *(carry or []),
        "name",
        "audience",
        F.lit(settings.system).alias("system"),
        school_year(F.col("window_end"), settings.school_year_start_month).alias("school_year"),
        "window_start",
        "window_end",
        F.lit(0).alias("currently_active"),
        F.lit(settings.category).alias("category"),
    )
    return rows.withColumn(
        "survey_key", content_key(SURVEY_KEY_PREFIX, *DIM_SURVEY_COLUMNS[1:])
    ).select(*(carry or []), *DIM_SURVEY_COLUMNS)


def new_surveys(staging: DataFrame, dim_survey: DataFrame, settings: LoadSettings) -> DataFrame:
    """New survey-window rows: windows whose end date this system has not loaded yet.

    By default a window is known by its end date alone, so a second survey ending
    on an already loaded date is never added; ``settings.survey_known_by_name``
    also requires the name to match. A NULL end is always new.
    """
    cands = survey_candidates(staging)
    known = dim_survey.where(F.col("system") == settings.system)
    if settings.survey_known_by_name:
        known = known.select(F.col("window_end").alias("_k_end"), fold("name").alias("_k_name"))
        cond = (cands["window_end"] == F.col("_k_end")) & (cands["_name"] == F.col("_k_name"))
    else:
        known = known.select(F.col("window_end").alias("_k_end"))
        cond = cands["window_end"] == F.col("_k_end")
    known = broadcast_if_small(known.distinct(), settings.broadcast_max_rows)
    return survey_rows(cands.join(known, cond, "left_anti"), settings)


def respondent_keys(staging: DataFrame, dim_survey: DataFrame, settings: LoadSettings,
                    carry: list[str] | None = None) -> DataFrame:
    """Distinct submissions' participant, survey key (NULL when unresolved), audience, number."""
    subs = staging.select(
        *(carry or []), "participant_id", "pulse_name", "pulse_window_end_date",
        "pulse_respondent_type", "display_id",
    ).distinct()
    return attach_survey_key(subs, dim_survey, settings, how="left")


def respondent_rows(keys: DataFrame, students: DataFrame, schools: DataFrame,
                    settings: LoadSettings, carry: list[str] | None = None) -> DataFrame:
    """Respondent-dimension rows of placed students: roster demographics and school.

    Participants without a roster row, without a school whose band holds their
    grade, or placed only in excluded schools give no row; a student placed in two
    schools gives two rows. Rows are distinct.
    """
    placed = attach_roster(keys, eligible_placements(students, schools, settings))
    return placed.select(
        *(carry or []),
        F.col("participant_id").alias("respondent_key"),
        "survey_key",
        F.lit(None).cast("string").alias("language"),
        F.col("school_name").alias("school"),
        F.col("pulse_respondent_type").alias("audience"),
        "grade",
        "gender",
        "race",
        "frl",
        F.lit(None).cast("string").alias("lgbt"),
        "ell",
        "sped",
        F.col("school_id").cast("int").alias("school_id"),
        F.col("display_id").alias("local_id"),
    ).distinct()


def new_respondents(staging: DataFrame, dim_survey: DataFrame, students: DataFrame,
                    schools: DataFrame, dim_respondent: DataFrame,
                    settings: LoadSettings) -> DataFrame:
    """New respondent-per-survey rows with roster demographics and school.

    Pairs of participant id (exact) and survey key already loaded are dropped
    before the roster join; a NULL survey key never matches. See ``respondent_rows``
    for the roster and school rules.
    """
    keys = respondent_keys(staging, dim_survey, settings)
    loaded = dim_respondent.select(
        F.col("respondent_key").alias("_r_key"), F.col("survey_key").alias("_r_survey")
    ).hint("merge")
    fresh = keys.join(
        loaded,
        (keys["participant_id"] == loaded["_r_key"]) & (keys["survey_key"] == loaded["_r_survey"]),
        "left_anti",
    )
    return respondent_rows(fresh, students, schools, settings)


def item_candidates(staging: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Distinct (label, sentiment, value) of staging; labels differing in case or spaces merge."""
    carry = carry or []
    cands = staging.where(F.col("choice").isNotNull()).select(
        *carry,
        "choice",
        sentiment_flag("responses_is_favorable").alias("sentiment"),
        F.col("number").alias("value"),
    ).distinct()
    return cands.groupBy(*carry, fold("choice").alias("_label"), "sentiment", "value").agg(
        F.min("choice").alias("response_orig")
    )


def item_rows(cands: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Response-item rows of label candidates, with an unknown (NULL) scale type."""
    return cands.select(
        *(carry or []),
        F.lit(None).cast("string").alias("response_type"),
        "response_orig",
        F.col("sentiment").cast("int"),
        F.col("value").cast("int"),
    )


def new_response_items(staging: DataFrame, dim_response_item: DataFrame,
                       settings: LoadSettings) -> DataFrame:
    """Answer labels never seen before, with an unknown (NULL) scale type.

    A label already present under any type, sentiment or value is not added.
    Labels differing only in case or trailing spaces are one label.
    """
    known = broadcast_if_small(
        dim_response_item.select(fold("response_orig").alias("_k_label")).distinct(),
        settings.broadcast_max_rows,
    )
    cands = item_candidates(staging)
    return item_rows(cands.join(known, cands["_label"] == known["_k_label"], "left_anti"))


def question_rows(staging: DataFrame, dim_survey: DataFrame, dim_response_item: DataFrame,
                  settings: LoadSettings, carry: list[str] | None = None) -> DataFrame:
    """Answers with their survey key and the scale type of the items people picked.

    An answer's type comes from items with the same label and sentiment; items of
    NULL type or of a type matching ``rejected_type_pattern`` are dropped before
    the per-question overrides apply.
    """
    answers = staging.select(
        *(carry or []), "pulse_name", "pulse_window_end_date", "responses_question_id",
        "responses_stem", "responses_dimension", "choice", "responses_is_favorable",
    ).distinct()
    answers = attach_survey_key(answers, dim_survey, settings, how="left")
    typed = attach_items_by_sentiment(answers, typed_items(dim_response_item, settings))
    pattern = f"%{settings.rejected_type_pattern.lower()}%"
    typed = typed.where(
        F.col("item_type").isNotNull() & ~F.lower(F.col("item_type")).like(pattern)
    )
    return typed.withColumn(
        "response_type",
        apply_scale_overrides(F.col("responses_question_id"), F.col("item_type"), settings),
    )


def question_groups(rows: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per survey key, folded stem and domain, and scale type, smallest spellings.

    Keeps the folded stem as ``_stem`` for comparison with loaded questions.
    """
    carry = carry or []
    return rows.groupBy(
        *carry,
        "survey_key",
        fold("responses_stem").alias("_stem"),
        fold("responses_dimension").alias("_domain"),
        "response_type",
    ).agg(
        F.min("responses_stem").alias("question"),
        F.min("responses_dimension").alias("domain"),
    )


def question_dim_rows(groups: DataFrame, settings: LoadSettings,
                      carry: list[str] | None = None) -> DataFrame:
    """Question-dimension rows of question groups, keyed by their content."""
    out = groups.select(
        *(carry or []),
        "survey_key",
        "question",
        "domain",
        F.lit(settings.department).alias("department"),
        "response_type",
        F.lit(None).cast("string").alias("common_question_key"),
        F.lit(None).cast("string").alias("question_cleaned"),
    )
    return out.withColumn(
        "question_key", content_key(QUESTION_KEY_PREFIX, *DIM_QUESTION_COLUMNS[1:])
    ).select(*(carry or []), *DIM_QUESTION_COLUMNS)


def new_questions(staging: DataFrame, dim_survey: DataFrame, dim_response_item: DataFrame,
                  dim_question: DataFrame, settings: LoadSettings) -> DataFrame:
    """New question-per-survey rows whose scale type comes from the answer items picked.

    A (survey key, stem) pair already loaded is dropped, stems compared ignoring
    case and trailing spaces; a NULL survey key never matches. A stem answered on
    two scale types, or under two domains, gives two rows.
    """
    groups = question_groups(question_rows(staging, dim_survey, dim_response_item, settings))
    loaded = broadcast_if_small(
        dim_question.select(
            F.col("survey_key").alias("_q_survey"), fold("question").alias("_q_text")
        ).distinct(),
        settings.broadcast_max_rows,
    )
    fresh = groups.join(
        loaded,
        (groups["survey_key"] == loaded["_q_survey"]) & (groups["_stem"] == loaded["_q_text"]),
        "left_anti",
    )
    return question_dim_rows(fresh, settings)


def fact_rows(staging: DataFrame, dim_survey: DataFrame, dim_question: DataFrame,
              dim_respondent: DataFrame, settings: LoadSettings,
              as_of: datetime | None, carry: list[str] | None = None) -> DataFrame:
    """Fact rows: one per selected choice resolving to a survey, question and respondent.

    Only windows ending after ``as_of`` minus ``settings.lookback`` load (no upper
    bound, so open windows count); ``as_of=None`` or ``lookback=None`` loads every
    window. Nothing is de-duplicated: repeated staging or dimension rows multiply.
    Survey and question lookups are broadcast; the respondent dimension grows with
    the feed, so that join always shuffles on (participant id, survey key), the only
    shuffle of the fact load. ``carry`` columns of staging (such as ``page_id``)
    are kept in front of the fact columns.
    """
    carry = carry or []
    rows = staging.select(
        *carry, "pulse_name", "pulse_window_end_date", "responses_stem", "participant_id",
        "choice",
    )
    cutoff = lookback_cutoff(as_of, settings.lookback) if as_of is not None else None
    if cutoff is not None:
        rows = rows.where(F.col("pulse_window_end_date") > wall_clock(cutoff))
    rows = attach_survey_key(rows, dim_survey, settings, how="inner")
    questions = broadcast_if_small(
        dim_question.select(
            "question_key", F.col("survey_key").alias("_q_survey"),
            fold("question").alias("_q_text"),
        ),
        settings.broadcast_max_rows,
    )
    rows = rows.join(
        questions,
        (fold(rows["responses_stem"]) == questions["_q_text"])
        & (rows["survey_key"] == questions["_q_survey"]),
        "inner",
    )
    respondents = dim_respondent.select(
        "respondent_key", F.col("survey_key").alias("_r_survey")
    ).hint("merge")
    rows = rows.join(
        respondents,
        (rows["participant_id"] == respondents["respondent_key"])
        & (rows["survey_key"] == respondents["_r_survey"]),
        "inner",
    )
    return rows.select(*carry, "respondent_key", "question_key",
                       F.col("choice").alias("response_orig"))


def has_choice(responses: str = "responses"):
    """True for a submission with at least one choice, i.e. one that has staging rows."""
    return F.coalesce(
        F.exists(F.col(responses), lambda a: F.coalesce(F.size(a["choices"]) > 0, F.lit(False))),
        F.lit(False),
    )


def latest_landed_response(landed: DataFrame) -> DataFrame:
    """``latest_response`` of the staging that ``landed`` would flatten to, without unnesting.

    Staging holds rows exactly for submissions with at least one choice, and
    ``responded_at`` is a submission field, so one pass over submissions suffices.
    """
    subs = landed.where(has_choice()).select(
        text_to_timestamp("responded_at").alias("responded_at"))
    return latest_response(subs)


def latest_response(staging: DataFrame) -> DataFrame:
    """One row: the latest ``responded_at`` of staging, the next fetch date, and its text."""
    latest = staging.agg(F.max("responded_at").alias("latest_responded_at"))
    nxt = F.date_add(F.to_date("latest_responded_at"), 1)
    return latest.select(
        "latest_responded_at",
        nxt.alias("next_after"),
        F.date_format(nxt, "yyyy-MM-dd").alias("next_after_text"),
    )


__all__ = [
    "fact_rows",
    "latest_response",
    "new_questions",
    "new_respondents",
    "new_response_items",
    "new_surveys",
    "question_rows",
    "survey_candidates",
]
