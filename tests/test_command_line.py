"""The command-line run does an incremental run, then a full reload, against one store."""

import fixtures as fx
from survey_mart.__main__ import main
from survey_mart.operators.flatten import flatten_submissions
from survey_mart.plans.store import TableStore, scratch_root
from survey_mart.schemas import FEED_PAGE


def test_incremental_then_full_reload(spark):
    import json
    from datetime import datetime

    root = f"{scratch_root(spark)}/cli-inputs"
    # Made-up feed: one page holding the hand-made Winter submissions, then the end page.
    subs = [s for s in fx.submissions() if s[0] in ("r1", "r2", "r4")]
    page = [dict(zip(["id", "pulse_id", "pulse_name", "pulse_window_id", "pulse_window_number",
                      "pulse_window_start_date", "pulse_window_end_date",
                      "pulse_respondent_type", "email", "state_id", "district_id", "display_id",
                      "participant_id", "responded_at", "needs_assistance",
                      "needs_assistance_asked"], s[:16])) for s in subs]
    for p, s in zip(page, subs):
        p["responses"] = [dict(zip(["question_id", "dimension_id", "skipped", "stem", "dimension",
                                    "is_favorable", "comment", "comment_share_name"], a[:8]),
                               choices=[dict(zip(["choice", "sort_order", "number"], c))
                                        for c in a[8]]) for a in s[16]]
    fetched = datetime(2024, 2, 4, 6)
    spark.createDataFrame([(1, fetched, 0, 200, json.dumps(page)), (2, fetched, 1, 200, "[]")],
                          FEED_PAGE).write.parquet(f"{root}/feed_pages.parquet")
    fx.landed(spark).write.parquet(f"{root}/pulse_responses.parquet")
    fx.students(spark).write.parquet(f"{root}/students.parquet")
    fx.schools(spark).write.parquet(f"{root}/schools.parquet")
    store = TableStore.fresh(spark, "cli")
    store.seed(fx.empty_model(spark))
    # Last week's staging holds only the Fall submission, so the cursor is 2023-10-06.
    store.replace("staging", flatten_submissions(fx.landed(spark)).where("id = 'r5'"))
    args = ["--store", store.root, "--inputs", root, "--as-of", "2024-02-04T06:00:00",
            "--system", fx.SETTINGS.system]
    first = main(args)
    assert first["staging"] == 7
    assert first["dim_survey"] == 1
    again = main(args + ["--full-reload"])
    assert again["staging"] == 9 + 7
    assert again["dim_survey"] == 1
