"""Landed submissions: the feed's pages already stored as nested Parquet rows.

The feed's own request filters (a responded-after date, one survey, one window)
become ``where`` clauses over the landed rows. They test submission-level
fields only, so they run before any unnesting and prune whole row groups
when the data is laid out by the filtered column.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_mart.functions.conversions import text_to_long, text_to_timestamp


def responded_on_or_after(submissions: DataFrame, after: date | str | None) -> DataFrame:
    """Submissions responded on or after midnight of ``after``; None keeps all.

    NULL or unreadable ``responded_at`` never passes a date filter.
    """
    if after is None:
        return submissions
    start = F.lit(str(after)).cast("date").cast("timestamp_ntz")
    return submissions.where(text_to_timestamp("responded_at") >= start)


def of_survey(submissions: DataFrame, pulse_id: int,
              pulse_window_id: int | None = None) -> DataFrame:
    """Submissions of one survey, and of one window of it when given."""
    cond = text_to_long("pulse_id") == F.lit(pulse_id)
    if pulse_window_id is not None:
        cond = cond & (text_to_long("pulse_window_id") == F.lit(pulse_window_id))
    return submissions.where(cond)
