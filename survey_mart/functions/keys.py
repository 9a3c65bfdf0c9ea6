"""Stable surrogate keys computed from a row's full content.

A row is rendered column by column as ``n;`` for NULL or ``v<length>:<text>;`` for
a value, which is injective: NULL differs from empty text, and ``('a', NULL)``
differs from ``(NULL, 'a')`` whatever the text holds. The key is a prefix plus
the SHA-256 hex of that rendering, so the same row gets the same key on every
run and under any partitioning, without a global sequence or a shuffle.
Timestamps render as ``YYYY-MM-DD HH:MM:SS``, numbers as decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _render_one(c: Column) -> Column:
    text = c.cast("string")
    return F.coalesce(
        F.concat(F.lit("v"), F.length(text).cast("string"), F.lit(":"), text, F.lit(";")),
        F.lit("n;"),
    )


def content_render(*cols: str) -> Column:
    """The row's columns as one injective text rendering."""
    return F.concat(*[_render_one(F.col(c)) for c in cols])


def content_key(prefix: str, *cols: str) -> Column:
    """``prefix`` followed by the SHA-256 hex of the row's rendering."""
    return F.concat(F.lit(prefix), F.sha2(content_render(*cols), 256))
