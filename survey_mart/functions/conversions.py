"""Conversions of feed text into typed columns, all JVM-side built-ins.

Feed leaves arrive as text (or as JSON numbers and booleans rendered as text).
Each conversion is total: text that cannot be read gives NULL, never an error,
so one bad submission cannot fail a run; ``plans.feed.validate_submissions``
reports such values separately.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Text a decimal integer field accepts: optional sign, digits.
DECIMAL_INTEGER = r"^[+-]?[0-9]+$"

# Leading or trailing spaces and ASCII control characters, which casts ignore.
EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def strip_blanks(c: Column | str) -> Column:
    """Text without leading or trailing spaces and control characters (tabs, newlines)."""
    return F.regexp_replace(_col(c), EDGE_BLANKS, "")


def text_to_long(c: Column | str) -> Column:
    """Trimmed decimal text to BIGINT; leading zeros drop, empty or junk text is NULL.

    ``try_cast`` of trimmed text accepts exactly an optionally signed run of
    decimal digits in range (no fractions, exponents or separators), ignoring
    surrounding tabs and newlines too, so no pattern check is needed on this hot
    path.
    """
    return F.trim(_col(c)).try_cast("bigint")


def text_to_int(c: Column | str) -> Column:
    """Trimmed decimal text to INT; empty or junk text is NULL."""
    return F.trim(_col(c)).try_cast("int")


def text_to_timestamp(c: Column | str) -> Column:
    """Date or date-time text to a zone-less timestamp.

    ``YYYY-MM-DD`` becomes midnight; ``YYYY-MM-DD HH:MM:SS`` and the ISO form with
    ``T`` keep their wall-clock date and time, and a trailing ``Z`` or offset is
    ignored rather than applied.
    """
    return F.trim(_col(c)).try_cast("timestamp_ntz")


def text_to_bool(c: Column | str) -> Column:
    """'true' / 'false' in any letter case to BOOLEAN; anything else is NULL.

    The usual spellings are matched byte for byte first; only other text pays for
    trimming and case folding.
    """
    raw = _col(c)
    folded = F.lower(F.trim(raw))
    return (
        F.when(raw == "true", F.lit(True))
        .when(raw == "false", F.lit(False))
        .when(folded == "true", F.lit(True))
        .when(folded == "false", F.lit(False))
    )


def true_text(c: Column | str) -> Column:
    """True when the text is 'true' in any letter case (NULL and anything else: false)."""
    return F.coalesce(text_to_bool(c), F.lit(False))


def fold(c: Column | str) -> Column:
    """Comparison form of names, stems and labels: lower case, trailing spaces removed.

    Participant ids are never folded: they are case-sensitive.
    """
    return F.lower(F.rtrim(_col(c)))


def sentiment_flag(c: Column | str) -> Column:
    """Favourable flag as 1, 0 or NULL."""
    return _col(c).cast("int")


def id_to_text(c: Column | str) -> Column:
    """A numeric student number as its decimal text, to meet the roster's text ids."""
    return _col(c).cast("bigint").cast("string")


def array_length(c: Column | str) -> Column:
    """Number of elements of an array, NULL for a NULL array (never the legacy -1)."""
    a = _col(c)
    return F.when(a.isNotNull(), F.size(a))
