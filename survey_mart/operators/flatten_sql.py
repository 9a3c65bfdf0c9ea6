"""Staging written as plain SQL (DuckDB dialect) over the landed ``pulse_responses`` table.

It states what ``flatten_submissions`` returns without sharing its code, so tests
can compare the two. ``STAGING_SQL`` is a complete query; the other queries embed
it as a common table expression named ``staging``.
"""

from __future__ import annotations


def stripped_sql(col: str) -> str:
    """Text without leading or trailing spaces and ASCII control characters."""
    return f"regexp_replace({col}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def long_sql(col: str) -> str:
    """Trimmed decimal-integer text to BIGINT, else NULL."""
    return (f"CASE WHEN regexp_full_match({stripped_sql(col)}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({stripped_sql(col)} AS BIGINT) END")


def int_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({stripped_sql(col)}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({stripped_sql(col)} AS INTEGER) END")


def timestamp_sql(col: str) -> str:
    """Date or date-time text to TIMESTAMP, wall clock kept, zone suffix ignored."""
    return ("TRY_CAST(regexp_replace(replace(trim(" + col + "), 'T', ' '), "
            "'([0-9]:[0-9][0-9](:[0-9][0-9](\\.[0-9]+)?)?)(Z|[+-][0-9][0-9](:?[0-9][0-9])?)$', "
            "'\\1') AS TIMESTAMP)")


def bool_sql(col: str) -> str:
    return f"CASE lower(trim({col})) WHEN 'true' THEN true WHEN 'false' THEN false END"


def fold_sql(col: str) -> str:
    return f"lower(rtrim({col}, ' '))"


def typed_staging_columns(sub: str = "", ans: str = "_ans", ch: str = "_ch") -> str:
    """The 27 staging columns from submission columns (qualified by ``sub`` when given),
    the answer struct column ``ans`` and the choice struct column ``ch``."""
    sub = f"{sub}." if sub else ""
    return f"""
    {sub}id AS id,
    {long_sql(f'{sub}pulse_id')} AS pulse_id,
    {sub}pulse_name AS pulse_name,
    {long_sql(f'{sub}pulse_window_id')} AS pulse_window_id,
    {long_sql(f'{sub}pulse_window_number')} AS pulse_window_number,
    {timestamp_sql(f'{sub}pulse_window_start_date')} AS pulse_window_start_date,
    {timestamp_sql(f'{sub}pulse_window_end_date')} AS pulse_window_end_date,
    {sub}pulse_respondent_type AS pulse_respondent_type,
    {sub}email AS email,
    {long_sql(f'{sub}state_id')} AS state_id,
    {sub}district_id AS district_id,
    {long_sql(f'{sub}display_id')} AS display_id,
    {sub}participant_id AS participant_id,
    {timestamp_sql(f'{sub}responded_at')} AS responded_at,
    {bool_sql(f'{sub}needs_assistance')} AS needs_assistance,
    {bool_sql(f'{sub}needs_assistance_asked')} AS needs_assistance_asked,
    {long_sql(f'{ans}.question_id')} AS responses_question_id,
    {ans}.dimension_id AS responses_dimension_id,
    {bool_sql(f'{ans}.skipped')} AS responses_skipped,
    {ans}.stem AS responses_stem,
    {ans}.dimension AS responses_dimension,
    {bool_sql(f'{ans}.is_favorable')} AS responses_is_favorable,
    {ans}.comment AS responses_comment,
    {bool_sql(f'{ans}.comment_share_name')} AS responses_comment_share_name,
    {ch}.choice AS choice,
    {int_sql(f'{ch}.sort_order')} AS sort_order,
    {int_sql(f'{ch}.number')} AS number"""


# One row per choice of every answer of every landed submission, no de-duplication.
STAGING_SQL = f"""
SELECT {typed_staging_columns()}
FROM (
    SELECT s.*, unnest(s._ans.choices) AS _ch
    FROM (SELECT p.*, unnest(p.responses) AS _ans FROM pulse_responses p) s
) flat
"""

# Staging that also keeps answers without choices and submissions without answers.
STAGING_KEEP_EMPTY_SQL = f"""
SELECT {typed_staging_columns()}
FROM (
    SELECT s.*, unnest(CASE WHEN len(coalesce(s._ans.choices, [])) = 0
                            THEN [NULL] ELSE s._ans.choices END) AS _ch
    FROM (
        SELECT p.*, unnest(CASE WHEN len(coalesce(p.responses, [])) = 0
                                THEN [NULL] ELSE p.responses END) AS _ans
        FROM pulse_responses p
    ) s
) flat
"""


def with_staging(body: str) -> str:
    """A query over staging: ``body`` may read the CTE ``staging``.

    A body starting with a comma continues the WITH list with more CTEs.
    """
    return f"WITH staging AS ({STAGING_SQL}){body}"
