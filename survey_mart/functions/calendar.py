"""Date arithmetic of the load: school years, the fetch cursor and the fact look-back."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(moment: datetime) -> Column:
    """A zone-less timestamp literal of a wall-clock time.

    Built from text, so neither the Python process's time zone nor the session's
    shifts it.
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def school_year(window_end: Column | str, start_month: int = 7) -> Column:
    """Four-digit school year of a date: its calendar year, plus one from ``start_month`` on."""
    d = F.col(window_end) if isinstance(window_end, str) else window_end
    return (F.year(d) + F.when(F.month(d) >= start_month, 1).otherwise(0)).cast("int")


def next_day_cursor(latest: Column | str) -> Column:
    """The calendar day after a timestamp, as a DATE; the next run fetches from it."""
    c = F.col(latest) if isinstance(latest, str) else latest
    return F.date_add(F.to_date(c), 1)


def lookback_cutoff(as_of: datetime, lookback: timedelta | None) -> datetime | None:
    """Run time minus the look-back, keeping the time of day; None means no bound."""
    if lookback is None:
        return None
    return as_of - lookback
