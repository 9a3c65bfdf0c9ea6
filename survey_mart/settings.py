"""Site settings of a survey load.

Every literal that belongs to one installation (the system and category the feed
loads under, the department label, the schools left out of respondent loads, the
questions scored on a reversed scale, the fact look-back) is a field here, so a
second site changes settings, not code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta


@dataclass(frozen=True)
class LoadSettings:
    # Survey-dimension scope of this feed: rows of other systems share the table.
    system: str = "PulseApp"
    category: str = "Pulse"
    # Constant department label given to every new question row.
    department: str = "School Culture"
    # Schools whose students are never loaded as respondents.
    excluded_school_ids: tuple[int, ...] = (8, 9, 20, 21, 22)
    # Question ids whose scale type is forced, whatever the answer items say.
    scale_overrides: dict[int, str] = field(
        default_factory=lambda: {1453: "Likert-Agreement-Reverse"}
    )
    # Scale types matching this text (any case) never give a question its type.
    rejected_type_pattern: str = "reverse"
    # Facts load only for windows ending after as_of minus this; None loads every window.
    lookback: timedelta | None = timedelta(days=7)
    # First month of a school year; the year is named by the calendar year it ends in.
    school_year_start_month: int = 7
    # Treat a survey window as known only when its end date and name both match.
    survey_known_by_name: bool = False
    # Largest row count a lookup table may have to be broadcast to every task.
    broadcast_max_rows: int = 200_000
