"""Flatten nested submissions into staging: one typed row per selected choice.

Two ``explode`` calls unnest ``responses[]`` and then ``choices[]``. Both run in
the scan's stage with no shuffle, so the job is embarrassingly parallel over
the landed files, and filters on submission fields are pushed below the
generators by Catalyst.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_mart.functions.calendar import wall_clock
from survey_mart.functions.conversions import (
    array_length,
    text_to_bool,
    text_to_int,
    text_to_long,
    text_to_timestamp,
)
from survey_mart.schemas import ANSWER_FIELDS, CHOICE_FIELDS, STAGING_COLUMNS, SUBMISSION_FIELDS

_LONG = {"pulse_id", "pulse_window_id", "pulse_window_number", "state_id", "display_id",
         "responses_question_id"}
_INT = {"sort_order", "number"}
_TIMESTAMP = {"pulse_window_start_date", "pulse_window_end_date", "responded_at"}
_BOOL = {"needs_assistance", "needs_assistance_asked", "responses_skipped",
         "responses_is_favorable", "responses_comment_share_name"}


def typed(name: str, raw: Column) -> Column:
    """The staging type of one column, converted from its feed text."""
    if name in _LONG:
        out = text_to_long(raw)
    elif name in _INT:
        out = text_to_int(raw)
    elif name in _TIMESTAMP:
        out = text_to_timestamp(raw)
    elif name in _BOOL:
        out = text_to_bool(raw)
    else:
        out = raw
    return out.alias(name)


def explode_choices(submissions: DataFrame, keep_empty: bool = False,
                    extra: list[str] | None = None, convert: bool = False) -> DataFrame:
    """Flat rows: submission fields, ``responses_*`` answer fields, choice fields.

    With ``keep_empty`` an answer without choices, and a submission without answers,
    still give one row with the missing levels NULL. With ``convert`` each level is
    converted to its staging type before the next level is unnested, so a
    submission's fields are converted once, not once per choice.
    """
    explode = F.explode_outer if keep_empty else F.explode
    extra = extra or []

    def level(name: str, col: Column) -> Column:
        return typed(name, col) if convert else col.alias(name)

    answers = submissions.select(
        *extra,
        *[level(f, F.col(f)) for f in SUBMISSION_FIELDS],
        explode("responses").alias("_answer"),
    )
    choices = answers.select(
        *extra,
        *SUBMISSION_FIELDS,
        *[level(f"responses_{f}", F.col(f"_answer.{f}")) for f in ANSWER_FIELDS],
        explode("_answer.choices").alias("_choice"),
    )
    return choices.select(
        *extra,
        *SUBMISSION_FIELDS,
        *[f"responses_{f}" for f in ANSWER_FIELDS],
        *[level(f, F.col(f"_choice.{f}")) for f in CHOICE_FIELDS],
    )


def flatten_submissions(submissions: DataFrame, keep_empty: bool = False,
                        load_time: datetime | None = None,
                        extra: list[str] | None = None) -> DataFrame:
    """Staging rows of nested submissions: the 27 typed columns in staging order.

    Rows are not de-duplicated: the row count equals the number of choices (plus,
    with ``keep_empty``, empty answers and empty submissions). ``load_time``
    appends a ``last_updated`` column holding the run time; ``extra`` columns
    (such as ``page_id``) are carried in front unchanged.
    """
    extra = extra or []
    flat = explode_choices(submissions, keep_empty=keep_empty, extra=extra, convert=True)
    cols = [F.col(c) for c in extra + STAGING_COLUMNS]
    if load_time is not None:
        cols.append(wall_clock(load_time).alias("last_updated"))
    return flat.select(*cols)


def response_count(col: str = "responses") -> Column:
    """Number of answers of a submission: 0 when empty, NULL when missing."""
    return array_length(col).cast("int").alias("response_count")


def with_response_count(submissions: DataFrame) -> DataFrame:
    """Landed submissions with ``responses`` replaced, in place, by its element count."""
    return submissions.select(
        *[response_count() if c == "responses" else F.col(c) for c in submissions.columns]
    )
