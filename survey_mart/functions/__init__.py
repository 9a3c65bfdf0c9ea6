"""Column expressions: typed conversions of feed text, text folding, dates and keys."""

from survey_mart.functions.calendar import (
    lookback_cutoff,
    next_day_cursor,
    school_year,
    wall_clock,
)
from survey_mart.functions.conversions import (
    array_length,
    fold,
    id_to_text,
    sentiment_flag,
    text_to_bool,
    text_to_int,
    text_to_long,
    text_to_timestamp,
    true_text,
)
from survey_mart.functions.keys import content_key

__all__ = [
    "array_length",
    "content_key",
    "fold",
    "id_to_text",
    "lookback_cutoff",
    "next_day_cursor",
    "school_year",
    "sentiment_flag",
    "text_to_bool",
    "text_to_int",
    "text_to_long",
    "text_to_timestamp",
    "true_text",
    "wall_clock",
]
