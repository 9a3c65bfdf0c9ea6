"""Accounting, validation and de-duplication of fetched feed pages and landed submissions.

These jobs answer the questions a weekly fetch raises: which pages were usable
and where the paged feed ended, which submissions carry values the load cannot
convert, which re-sent copies of a submission are current, and which late
responses fall behind the incremental cursor and would be lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_mart.functions.conversions import (
    DECIMAL_INTEGER,
    array_length,
    strip_blanks,
    text_to_timestamp,
)
from survey_mart.operators.flatten import response_count
from survey_mart.operators.lookups import broadcast_if_small
from survey_mart.schemas import SUBMISSION_FIELDS
from survey_mart.sources.feed_pages import land_pages, parsed_pages


def choice_total(responses: Column) -> Column:
    """Staging rows a submission yields: its choices over all answers (0 when none)."""
    return F.coalesce(
        F.aggregate(responses, F.lit(0),
                    lambda acc, a: acc + F.coalesce(array_length(a["choices"]), F.lit(0))),
        F.lit(0),
    )


def feed_page_counts(pages: DataFrame) -> DataFrame:
    """Per page row: usable or not, end of feed or not, submissions and staging rows it yields."""
    parsed = parsed_pages(pages)
    subs = F.size("submissions")
    rows = F.aggregate("submissions", F.lit(0).cast("bigint"),
                       lambda acc, s: acc + choice_total(s["responses"]).cast("bigint"))
    return parsed.select(
        "page_id",
        "usable",
        (F.col("usable") & (subs == 0)).alias("is_end"),
        F.when(F.col("usable"), subs).cast("bigint").alias("submissions"),
        F.when(F.col("usable"), rows).cast("bigint").alias("staging_rows"),
    )


def feed_run_page_count(pages: DataFrame) -> DataFrame:
    """Per fetch run: the first empty page, data pages before it, and pages fetched again."""
    counts = parsed_pages(pages).select(
        "fetched_at", "page_no", "usable", F.size("submissions").alias("n")
    )
    per_page = counts.groupBy("fetched_at", "page_no").agg(
        F.max(F.col("usable") & (F.col("n") == 0)).alias("_end"),
        F.max(F.col("usable") & (F.col("n") > 0)).alias("_data"),
        F.max(~F.col("usable")).alias("_retried"),
    )
    per_run = per_page.groupBy("fetched_at").agg(
        F.min(F.when(F.col("_end"), F.col("page_no"))).alias("end_page")
    )
    joined = per_page.join(per_run, "fetched_at")
    return joined.groupBy("fetched_at", "end_page").agg(
        F.countDistinct(F.when(F.col("_data") & (F.col("page_no") < F.col("end_page")),
                               F.col("page_no"))).alias("pages"),
        F.countDistinct(F.when(F.col("_retried"), F.col("page_no"))).alias("retried_pages"),
    ).select("fetched_at", F.col("end_page").cast("int"), "pages", "retried_pages")


# Checked forms of feed text.
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_FIELDS = ["pulse_id", "pulse_window_id", "pulse_window_number", "state_id", "display_id"]


def _bad_integer(c: Column) -> Column:
    t = strip_blanks(c)
    return t.isNotNull() & (t != "") & ~t.rlike(DECIMAL_INTEGER)


def _bad_date(c: Column, pattern: str) -> Column:
    t = F.trim(c)
    return ~t.rlike(pattern) | text_to_timestamp(t).isNull()


def _failure(field: str, raw: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), raw.cast("string").alias("raw_value"))


def _choice_failures(field: str):
    """For one answer: the failing values of ``field`` over its choices."""

    def of_answer(a: Column) -> Column:
        return F.transform(
            F.filter(F.coalesce(a["choices"], F.array()), lambda c: _bad_integer(c[field])),
            lambda c: _failure(field, c[field]),
        )

    return of_answer


def submission_failures(submissions: DataFrame) -> Column:
    """Array of (field, raw_value) for every value of a submission the load cannot convert."""
    scalar = [
        F.when(F.col("id").isNull() | (F.trim("id") == ""), _failure("id", F.col("id"))),
        F.when(F.col("responded_at").isNull() | _bad_date(F.col("responded_at"), DATE_TIME),
               _failure("responded_at", F.col("responded_at"))),
    ]
    for c in ["pulse_window_start_date", "pulse_window_end_date"]:
        scalar.append(F.when(F.col(c).isNotNull() & _bad_date(F.col(c), DATE_ONLY),
                             _failure(c, F.col(c))))
    for c in INTEGER_FIELDS:
        scalar.append(F.when(_bad_integer(F.col(c)), _failure(c, F.col(c))))
    empty = F.array().cast(
        "array<struct<field:string,raw_value:string>>"
    )
    answers = F.coalesce(F.col("responses"), F.array())
    questions = F.transform(
        F.filter(answers, lambda a: _bad_integer(a["question_id"])),
        lambda a: _failure("responses_question_id", a["question_id"]),
    )
    nested = [questions] + [F.flatten(F.transform(answers, _choice_failures(field)))
                            for field in ["sort_order", "number"]]
    return F.concat(
        F.filter(F.array(*scalar), lambda x: x.isNotNull()),
        *[F.coalesce(n, empty) for n in nested],
    )


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Submissions with ``failures``: the values that cannot be converted (empty when clean)."""
    return submissions.withColumn("failures", submission_failures(submissions))


def clean_and_quarantined(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split submissions into those safe to flatten and those to quarantine whole."""
    checked = validate_submissions(submissions)
    clean = checked.where(F.size("failures") == 0).drop("failures")
    return clean, checked.where(F.size("failures") > 0)


def validation_failures(pages: DataFrame) -> DataFrame:
    """One row per value of a fed submission that cannot be converted, naming its field."""
    checked = validate_submissions(land_pages(pages))
    return checked.select(
        "page_id", "submission_index", "id", F.explode("failures").alias("f")
    ).select("page_id", "submission_index", "id", "f.field", "f.raw_value")


def current_copies(landed: DataFrame, pages: DataFrame, answers: bool = True) -> DataFrame:
    """One current row per submission id across landed history and newly fetched pages.

    The current copy has the latest ``fetched_at``, then the highest page number,
    then comes from the new feed with the highest page id; copies still tied
    (different submissions sent under one id on one page) are settled by their
    scalar fields, greatest first. The choice is a ``max_by`` aggregate, which
    combines map-side, so an id re-sent many times never gathers its copies in one
    task. ``copies`` counts the rows of the id. With ``answers`` the current copy
    keeps its nested ``responses``; without, only ``response_count`` travels
    through the shuffle.
    """
    kept = "responses" if answers else "response_count"
    old = landed.select(*SUBMISSION_FIELDS, "responses", "fetched_at", "page_no",
                        F.lit(0).alias("_source"), F.lit(None).cast("bigint").alias("page_id"))
    new = land_pages(pages).select(*SUBMISSION_FIELDS, "responses", "fetched_at", "page_no",
                                   F.lit(1).alias("_source"), "page_id")
    rows = old.unionByName(new).where(F.col("id").isNotNull() & (F.col("id") != ""))
    rows = rows.withColumn("response_count", response_count())
    if not answers:
        rows = rows.drop("responses")
    # Copies that tie on all of these are settled by their own fields, greatest first,
    # so the pick never depends on partitioning.
    tie_break = [c for c in SUBMISSION_FIELDS if c != "id"] + ["response_count"]
    order = F.struct("fetched_at", "page_no", "_source", "page_id", *tie_break)
    payload = [c for c in SUBMISSION_FIELDS if c != "id"] + [kept, "fetched_at"]
    best = rows.groupBy("id").agg(
        F.max_by(F.struct(*payload), order).alias("b"),
        F.count(F.lit(1)).alias("copies"),
    )
    return best.select("id", *[F.col(f"b.{c}").alias(c) for c in payload], "copies")


def dedupe_resent(landed: DataFrame, pages: DataFrame) -> DataFrame:
    """Current copies for display: the nested answers replaced by their number."""
    cur = current_copies(landed, pages, answers=False)
    return cur.select(*SUBMISSION_FIELDS, "response_count", "fetched_at", "copies")


def late_responses(pages: DataFrame, landed: DataFrame, cursor_date, max_rows: int) -> DataFrame:
    """Fed submissions responded before the cursor date and never landed: a weekly run loses them.

    Only ids that occur in the feed are looked up among the landed ids (a semi-join
    against the feed's ids, broadcast when their count is small), so the landed
    history is scanned once and never shuffled whole.
    """
    fed = land_pages(pages)
    if cursor_date is None:
        return fed.where(F.lit(False)).select(
            "page_id", "id", "participant_id", "pulse_window_id",
            text_to_timestamp("responded_at").alias("responded_at"),
            F.lit(None).cast("int").alias("days_before"),
        )
    cursor = F.lit(str(cursor_date)).cast("date")
    responded = text_to_timestamp("responded_at")
    early = fed.where(responded < cursor.cast("timestamp_ntz"))
    fed_ids = broadcast_if_small(
        early.select(F.col("id").alias("_fid")).where(F.col("_fid").isNotNull()).distinct(),
        max_rows,
    )
    known = landed.select("id").join(fed_ids, F.col("id") == fed_ids["_fid"], "left_semi")
    known = broadcast_if_small(known.select(F.col("id").alias("_kid")).distinct(), max_rows)
    late = early.join(known, early["id"] == known["_kid"], "left_anti")
    return late.select(
        "page_id", "id", "participant_id", "pulse_window_id",
        responded.alias("responded_at"),
        F.datediff(cursor, F.to_date(responded)).alias("days_before"),
    )
