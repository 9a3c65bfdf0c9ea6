"""A small hand-made survey feed: two survey windows, four students, six submissions.

All names, ids and answers are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from survey_mart import schemas
from survey_mart.settings import LoadSettings

WINTER = ("Winter", "2024-01-22", "2024-02-02", "7002")
FALL = ("Fall", "2023-10-02", "2023-10-13", "7001")
STEMS = {"101": "safe", "102": "lunch", "103": "clubs", "107": "alone"}
AS_OF = datetime(2024, 2, 4, 6, 0, 0)
SETTINGS = LoadSettings(excluded_school_ids=(8,), scale_overrides={107: "Likert-Agreement-Reverse"})
FETCHED = datetime(2024, 2, 4, 6, 0, 0)

# Answer-scale items both scales start with.
SEED_ITEMS = [
    ("Likert-Agreement", "Strongly Disagree", 0, 1),
    ("Likert-Agreement", "Disagree", 0, 2),
    ("Likert-Agreement", "Neutral", 0, 3),
    ("Likert-Agreement", "Agree", 1, 4),
    ("Likert-Agreement", "Strongly Agree", 1, 5),
    ("Likert-Agreement-Reverse", "Strongly Disagree", 1, 5),
    ("Likert-Agreement-Reverse", "Disagree", 1, 4),
    ("Likert-Agreement-Reverse", "Neutral", 0, 3),
    ("Likert-Agreement-Reverse", "Agree", 0, 2),
    ("Likert-Agreement-Reverse", "Strongly Agree", 0, 1),
]


def answer(qid: str, choices: list[str], favorable: str | None, skipped: bool = False):
    return (qid, None, "true" if skipped else "false", STEMS[qid], "Domain", favorable, None,
            None, [(c, str(i), str(i + 1)) for i, c in enumerate(choices)])


def submission(sid, window, participant, display_id, responded_at, answers, page_no=0,
               fetched_at=FETCHED):
    name, start, end, window_id = window
    return (sid, "7", name, window_id, "1", start, end, "students", f"{participant}@example.org",
            None, "D1", display_id, participant, responded_at, "false", "true", answers,
            page_no, fetched_at)


def submissions() -> list[tuple]:
    return [
        submission("r1", WINTER, "aB1", "1001", "2024-01-29 09:00:00",
                   [answer("101", ["Agree"], "true"), answer("107", ["Neutral"], "false"),
                    answer("102", [], None, skipped=True)]),
        submission("r2", WINTER, "Ab1", "1002", "2024-01-31 14:30:00",
                   [answer("101", ["Disagree"], "false"), answer("107", ["Agree"], "false"),
                    answer("103", ["Art", "Music"], None)]),
        submission("r3", WINTER, "c3", "1003", "2024-01-30 08:00:00",
                   [answer("101", ["Agree"], "true")]),
        submission("r4", WINTER, "d4", None, "2024-01-30 10:00:00",
                   [answer("101", ["Agree"], "true")]),
        submission("r5", FALL, "aB1", "1001", "2023-10-05 11:00:00",
                   [answer("101", ["Agree"], "true")]),
        submission("r6", WINTER, "e5", None, "2024-02-01 12:00:00", []),
    ]


def landed(spark: SparkSession):
    return spark.createDataFrame(submissions(), schemas.LANDED_SUBMISSION)


def pages(spark: SparkSession):
    """The same submissions as one fetched page, not yet parsed."""
    page = F.to_json(F.collect_list(F.struct(*schemas.SUBMISSION_FIELDS, "responses")))
    return landed(spark).coalesce(1).groupBy("fetched_at", "page_no").agg(page.alias("body")).select(
        F.lit(0).cast("bigint").alias("page_id"), "fetched_at", "page_no", F.lit(200).alias("http_status"), "body")


def students(spark: SparkSession):
    rows = [("1001", 10, 3, "3", "F", "A", "Free", "EO", "None"),
            ("1002", 10, 6, "6", "M", "B", "Paid", "EL", "None"),
            ("1003", 20, 4, "4", "F", "C", "Free", "EO", "None")]
    return spark.createDataFrame(rows, schemas.STUDENTS)


def schools(spark: SparkSession):
    rows = [(1, "North Elementary", 10, 0, 4), (2, "North Middle", 10, 5, 8),
            (8, "South K-8", 20, 0, 8)]
    return spark.createDataFrame(rows, schemas.SCHOOLS)


def empty_model(spark: SparkSession) -> dict:
    out = {name: spark.createDataFrame([], schema) for name, schema in
           schemas.MODEL_TABLES.items()}
    out["dim_response_item"] = spark.createDataFrame(SEED_ITEMS, schemas.DIM_RESPONSE_ITEM)
    return out
