"""Raw fetched feed pages: parse each page body into submissions, or reject the page.

A page is usable when it was fetched with HTTP 200 and its body is one complete
JSON array of submission objects. Error replies (``{"error": ...}``, even with
status 200), truncated or invalid JSON and non-200 replies give no submissions;
they are returned by ``rejected_pages`` with a reason instead, so a retry of the
same page can be told apart from data loss. Parsing uses the declared schema
with every leaf as text: JSON numbers keep their digits and booleans become
``'true'``/``'false'``. Each page row is parsed on its own, in the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from survey_mart.schemas import SUBMISSION, SUBMISSION_FIELDS

PAGE_BODY = T.ArrayType(SUBMISSION)

PAGE_COLUMNS = ["page_id", "fetched_at", "page_no"]


def _is_array(body: Column) -> Column:
    """Whether the text is one complete JSON array, with JSON white space around it at most.

    Spark's parser stops after the first value; as an element of a longer array, text that
    goes on after it is not valid.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return F.ltrim(body, F.lit(" \t\r\n")).startswith("[") & F.coalesce(alone, F.lit(False))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Page rows with ``submissions`` (the parsed array or NULL), ``usable`` and ``reject_reason``."""
    length = F.json_array_length("body")
    parsed = F.from_json("body", PAGE_BODY)
    is_array = _is_array(F.col("body")) & length.isNotNull()
    ok_status = F.col("http_status") == 200
    usable = ok_status & is_array & parsed.isNotNull()
    reason = (
        F.when(~ok_status | F.col("http_status").isNull(), F.lit("http_status"))
        .when(F.get_json_object("body", "$").isNull() & ~is_array, F.lit("invalid_json"))
        .when(~is_array, F.lit("not_an_array"))
        .when(parsed.isNull(), F.lit("not_submissions"))
    )
    return pages.select(
        "*",
        F.when(usable, parsed).alias("submissions"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
        F.when(~F.coalesce(usable, F.lit(False)), reason).alias("reject_reason"),
    )


def land_pages(pages: DataFrame) -> DataFrame:
    """Submissions of every usable page: page columns, ``submission_index`` and the raw fields.

    Every page row counts, so a submission sent on two pages appears twice.
    ``responses`` keeps the full nested answers.
    """
    # A page that is not usable has no submissions. It is dropped after the unnesting, as Spark would
    # run a filter before it, and so the parsing, ahead of the exchange that deals pages over tasks.
    rows = parsed_pages(pages).select(*PAGE_COLUMNS, F.posexplode_outer("submissions").alias("submission_index", "s"))
    return rows.where(F.col("submission_index").isNotNull()).select(
        *PAGE_COLUMNS,
        F.col("submission_index").cast("int"),
        *[F.col(f"s.{f}").alias(f) for f in SUBMISSION_FIELDS],
        F.col("s.responses").alias("responses"),
    )


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Page rows that give no submissions, with the reason (status, invalid JSON, not an array)."""
    return parsed_pages(pages).where(~F.col("usable")).select(
        "page_id", "fetched_at", "page_no", "http_status", "body", "reject_reason"
    )
