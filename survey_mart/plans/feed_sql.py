"""The feed-page jobs written as plain SQL (DuckDB dialect, its JSON functions), for tests."""

from __future__ import annotations

from survey_mart.operators.flatten_sql import timestamp_sql
from survey_mart.plans.model_sql import LATEST_RESPONSE_SQL
from survey_mart.schemas import SUBMISSION_FIELDS

_FIELDS = ",\n       ".join(f"json_extract_string(j, '$.{c}') AS {c}" for c in SUBMISSION_FIELDS)

# Usable pages (status 200, one complete JSON array) and their elements, in page order.
FED_SUBMISSIONS_CTE = f"""valid AS (
    SELECT page_id, fetched_at, page_no, http_status,
           CASE WHEN json_valid(body) THEN body END AS body FROM feed_pages),
usable AS (
    SELECT page_id, fetched_at, page_no,
           CASE WHEN json_type(body) = 'ARRAY' THEN body END AS body
    FROM valid WHERE http_status = 200),
elems AS (
    SELECT page_id, fetched_at, page_no,
           unnest(json_extract(body, '$[*]')) AS j,
           generate_subscripts(json_extract(body, '$[*]'), 1) - 1 AS submission_index
    FROM usable WHERE body IS NOT NULL),
fed AS (
    SELECT page_id, fetched_at, page_no, CAST(submission_index AS INTEGER) AS submission_index,
       {_FIELDS},
       CAST(CASE WHEN json_type(j, '$.responses') = 'ARRAY'
                 THEN json_array_length(j, '$.responses') END AS INTEGER) AS response_count,
       j
    FROM elems)"""

_FED_COLUMNS = ", ".join(["page_id", "fetched_at", "page_no"] + SUBMISSION_FIELDS
                         + ["response_count"])

LAND_FEED_PAGES_SQL = f"WITH {FED_SUBMISSIONS_CTE} SELECT {_FED_COLUMNS} FROM fed"

FEED_PAGE_COUNTS_SQL = """
WITH v AS (
    SELECT page_id, http_status, CASE WHEN json_valid(body) THEN body END AS body FROM feed_pages),
p AS (
    SELECT page_id,
           coalesce(http_status = 200 AND json_type(body) = 'ARRAY', false) AS usable,
           CASE WHEN http_status = 200 AND json_type(body) = 'ARRAY' THEN body END AS body
    FROM v)
SELECT page_id, usable, usable AND json_array_length(body) = 0 AS is_end,
       CASE WHEN usable THEN json_array_length(body) END AS submissions,
       CASE WHEN usable THEN coalesce((
           SELECT sum(CASE WHEN json_type(c) = 'ARRAY' THEN json_array_length(c) ELSE 0 END)
           FROM unnest(json_extract(body, '$[*].responses[*].choices')) AS t(c)), 0) END
           AS staging_rows
FROM p"""

FEED_RUN_PAGE_COUNT_SQL = """
WITH v AS (
    SELECT fetched_at, page_no, http_status,
           CASE WHEN json_valid(body) THEN body END AS body FROM feed_pages),
a AS (
    SELECT fetched_at, page_no, http_status,
           CASE WHEN json_type(body) = 'ARRAY' THEN body END AS body FROM v),
p AS (
    SELECT fetched_at, page_no,
           coalesce(http_status = 200 AND body IS NOT NULL, false) AS usable,
           json_array_length(body) AS n
    FROM a),
runs AS (SELECT fetched_at, min(page_no) FILTER (WHERE usable AND n = 0) AS end_page
         FROM p GROUP BY fetched_at)
SELECT r.fetched_at, r.end_page,
       count(DISTINCT p.page_no) FILTER (WHERE p.usable AND p.n > 0 AND p.page_no < r.end_page)
           AS pages,
       count(DISTINCT p.page_no) FILTER (WHERE NOT p.usable) AS retried_pages
FROM runs r JOIN p ON p.fetched_at = r.fetched_at
GROUP BY r.fetched_at, r.end_page"""

LATE_RESPONSES_SQL = f"""
WITH {FED_SUBMISSIONS_CTE},
cur AS (SELECT next_after FROM ({LATEST_RESPONSE_SQL}))
SELECT f.page_id, f.id, f.participant_id, f.pulse_window_id,
       {timestamp_sql('f.responded_at')} AS responded_at,
       CAST(date_diff('day', CAST({timestamp_sql('f.responded_at')} AS DATE), cur.next_after)
            AS INTEGER) AS days_before
FROM fed f, cur
WHERE {timestamp_sql('f.responded_at')} < CAST(cur.next_after AS TIMESTAMP)
  AND NOT EXISTS (SELECT 1 FROM pulse_responses p WHERE p.id = f.id)"""

_LANDED_FIELDS = ", ".join(SUBMISSION_FIELDS)
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in SUBMISSION_FIELDS[1:] + ["response_count"])

DEDUPE_RESENT_SQL = f"""
WITH {FED_SUBMISSIONS_CTE},
allrows AS (
    SELECT {_LANDED_FIELDS},
           CAST(CASE WHEN responses IS NOT NULL THEN len(responses) END AS INTEGER) AS response_count,
           fetched_at, page_no, 0 AS src, CAST(NULL AS BIGINT) AS page_id
    FROM pulse_responses
    UNION ALL
    SELECT {_LANDED_FIELDS}, response_count, fetched_at, page_no, 1 AS src, page_id FROM fed),
kept AS (SELECT * FROM allrows WHERE id IS NOT NULL AND id <> '')
SELECT {_LANDED_FIELDS}, response_count, fetched_at, copies
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_no DESC,
                                   src DESC, page_id DESC NULLS LAST, {_TIE_BREAK}) AS n,
             count(*) OVER (PARTITION BY id) AS copies FROM kept)
WHERE n = 1"""

REJECTED_PAGES_SQL = """
WITH v AS (SELECT *, json_valid(body) AS valid FROM feed_pages),
t AS (SELECT *, CASE WHEN valid THEN json_type(CASE WHEN valid THEN body END) END AS kind FROM v)
SELECT page_id, fetched_at, page_no, http_status, body,
       CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
            WHEN NOT valid THEN 'invalid_json'
            ELSE 'not_an_array' END AS reject_reason
FROM t
WHERE http_status IS NULL OR http_status <> 200 OR NOT valid OR kind <> 'ARRAY'"""
