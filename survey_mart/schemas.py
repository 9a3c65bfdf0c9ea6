"""Declared schemas of the feed, the staging table and the model tables.

Every leaf of a submission is read as text and converted once, during flattening,
so a JSON number, a quoted number and a padded number all land the same way.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

CHOICE = T.StructType(
    [T.StructField("choice", _S), T.StructField("sort_order", _S), T.StructField("number", _S)]
)

ANSWER = T.StructType(
    [
        T.StructField("question_id", _S),
        T.StructField("dimension_id", _S),
        T.StructField("skipped", _S),
        T.StructField("stem", _S),
        T.StructField("dimension", _S),
        T.StructField("is_favorable", _S),
        T.StructField("comment", _S),
        T.StructField("comment_share_name", _S),
        T.StructField("choices", T.ArrayType(CHOICE)),
    ]
)

# Scalar fields of one submission, in the order the feed documents them.
SUBMISSION_FIELDS = [
    "id",
    "pulse_id",
    "pulse_name",
    "pulse_window_id",
    "pulse_window_number",
    "pulse_window_start_date",
    "pulse_window_end_date",
    "pulse_respondent_type",
    "email",
    "state_id",
    "district_id",
    "display_id",
    "participant_id",
    "responded_at",
    "needs_assistance",
    "needs_assistance_asked",
]

# Answer fields repeated on every staging row, prefixed ``responses_`` there.
ANSWER_FIELDS = [
    "question_id",
    "dimension_id",
    "skipped",
    "stem",
    "dimension",
    "is_favorable",
    "comment",
    "comment_share_name",
]

CHOICE_FIELDS = ["choice", "sort_order", "number"]

SUBMISSION = T.StructType(
    [T.StructField(f, _S) for f in SUBMISSION_FIELDS]
    + [T.StructField("responses", T.ArrayType(ANSWER))]
)

# A landed submission: the submission plus the landing run and page it came from.
LANDED_SUBMISSION = T.StructType(
    list(SUBMISSION.fields)
    + [T.StructField("page_no", T.IntegerType()), T.StructField("fetched_at", T.TimestampType())]
)

# One fetched page of the feed, not yet parsed.
FEED_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", _S),
    ]
)

# Staging: one typed row per selected choice, 27 columns in this order.
STAGING = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("pulse_id", T.LongType()),
        T.StructField("pulse_name", _S),
        T.StructField("pulse_window_id", T.LongType()),
        T.StructField("pulse_window_number", T.LongType()),
        T.StructField("pulse_window_start_date", T.TimestampNTZType()),
        T.StructField("pulse_window_end_date", T.TimestampNTZType()),
        T.StructField("pulse_respondent_type", _S),
        T.StructField("email", _S),
        T.StructField("state_id", T.LongType()),
        T.StructField("district_id", _S),
        T.StructField("display_id", T.LongType()),
        T.StructField("participant_id", _S),
        T.StructField("responded_at", T.TimestampNTZType()),
        T.StructField("needs_assistance", T.BooleanType()),
        T.StructField("needs_assistance_asked", T.BooleanType()),
        T.StructField("responses_question_id", T.LongType()),
        T.StructField("responses_dimension_id", _S),
        T.StructField("responses_skipped", T.BooleanType()),
        T.StructField("responses_stem", _S),
        T.StructField("responses_dimension", _S),
        T.StructField("responses_is_favorable", T.BooleanType()),
        T.StructField("responses_comment", _S),
        T.StructField("responses_comment_share_name", T.BooleanType()),
        T.StructField("choice", _S),
        T.StructField("sort_order", T.IntegerType()),
        T.StructField("number", T.IntegerType()),
    ]
)

STAGING_COLUMNS = [f.name for f in STAGING.fields]

DIM_SURVEY = T.StructType(
    [
        T.StructField("survey_key", _S),
        T.StructField("name", _S),
        T.StructField("audience", _S),
        T.StructField("system", _S),
        T.StructField("school_year", T.IntegerType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("currently_active", T.IntegerType()),
        T.StructField("category", _S),
    ]
)

DIM_RESPONDENT = T.StructType(
    [T.StructField(c, _S) for c in (
        "respondent_key", "survey_key", "language", "school", "audience", "grade",
        "gender", "race", "frl", "lgbt", "ell", "sped")]
    + [T.StructField("school_id", T.IntegerType()), T.StructField("local_id", T.LongType())]
)

DIM_RESPONSE_ITEM = T.StructType(
    [
        T.StructField("response_type", _S),
        T.StructField("response_orig", _S),
        T.StructField("sentiment", T.IntegerType()),
        T.StructField("value", T.IntegerType()),
    ]
)

DIM_QUESTION = T.StructType(
    [T.StructField(c, _S) for c in (
        "question_key", "survey_key", "question", "domain", "department",
        "response_type", "common_question_key", "question_cleaned")]
)

FACT_RESPONSE = T.StructType(
    [T.StructField(c, _S) for c in ("respondent_key", "question_key", "response_orig")]
)

STUDENTS = T.StructType(
    [
        T.StructField("student_id", _S),
        T.StructField("campus_key", T.IntegerType()),
        T.StructField("grade_number", T.IntegerType()),
    ]
    + [T.StructField(c, _S) for c in ("grade", "gender", "race", "frl", "ell", "sped")]
)

SCHOOLS = T.StructType(
    [
        T.StructField("school_id", T.IntegerType()),
        T.StructField("school_name", _S),
        T.StructField("campus_key", T.IntegerType()),
        T.StructField("low_grade", T.IntegerType()),
        T.StructField("high_grade", T.IntegerType()),
    ]
)

MODEL_TABLES = {
    "dim_survey": DIM_SURVEY,
    "dim_respondent": DIM_RESPONDENT,
    "dim_response_item": DIM_RESPONSE_ITEM,
    "dim_question": DIM_QUESTION,
    "fact_response": FACT_RESPONSE,
}

# Order in which a model load appends: each step reads what the earlier ones added.
MODEL_LOAD_ORDER = ["dim_survey", "dim_respondent", "dim_response_item", "dim_question", "fact_response"]
