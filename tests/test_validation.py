"""Feed validation names the same failing values as a plain-Python check of the JSON."""

import json
import re
from collections import Counter

from survey_mart import jobs
from survey_mart.sources.tables import TableFolder

DATE_TIME = re.compile(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?")
DATE = re.compile(r"\d{4}-\d{2}-\d{2}")
INTEGER = re.compile(r"[+-]?\d+")


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


BLANKS = "".join(chr(c) for c in range(0x21))


def bad_int(v):
    t = text(v)
    return t is not None and t.strip(BLANKS) != "" and not INTEGER.fullmatch(t.strip(BLANKS))


def expected(pages):
    out = Counter()
    for page_id, status, body in pages:
        if status != 200:
            continue
        try:
            subs = json.loads(body)
        except ValueError:
            continue
        if not isinstance(subs, list):
            continue
        for i, s in enumerate(subs):
            fails = []
            sid = text(s.get("id"))
            if sid is None or sid.strip() == "":
                fails.append(("id", sid))
            ra = text(s.get("responded_at"))
            if ra is None or not DATE_TIME.fullmatch(ra.strip()):
                fails.append(("responded_at", ra))
            for f in ("pulse_window_start_date", "pulse_window_end_date"):
                v = text(s.get(f))
                if v is not None and not DATE.fullmatch(v.strip()):
                    fails.append((f, v))
            for f in ("pulse_id", "pulse_window_id", "pulse_window_number", "state_id",
                      "display_id"):
                if bad_int(s.get(f)):
                    fails.append((f, text(s.get(f))))
            for a in s.get("responses") or []:
                if a is None:
                    continue
                if bad_int(a.get("question_id")):
                    fails.append(("responses_question_id", text(a.get("question_id"))))
            for field in ("sort_order", "number"):
                for a in s.get("responses") or []:
                    for c in (a or {}).get("choices") or []:
                        if c is not None and bad_int(c.get(field)):
                            fails.append((field, text(c.get(field))))
            for f, v in fails:
                out[(page_id, i, sid, f, v)] += 1
    return out


import pytest


@pytest.mark.parametrize("folder_name", ["odd", "sf0.1"])
def test_validation_matches_python_check(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    pages = [(r["page_id"], r["http_status"], r["body"])
             for r in TableFolder(spark, folder).feed_pages.collect()]
    want = expected(pages)
    got = Counter(tuple(r) for r in jobs.validate_feed_submissions(spark, folder).collect())
    assert got == want


def test_validation_names_every_bad_field(spark):
    # A made-up page whose one submission carries a bad value in every checked field.
    sub = {"id": " ", "pulse_id": "x1", "pulse_window_id": 12, "pulse_window_number": "1.5",
           "state_id": "", "display_id": "n/a", "responded_at": "2024-13-01",
           "pulse_window_start_date": "2024/01/01", "pulse_window_end_date": None,
           "responses": [{"question_id": "q9", "choices": [{"sort_order": "a", "number": "2"},
                                                            {"sort_order": "1", "number": "+"}]},
                         None]}
    body = json.dumps([sub, {"id": "ok", "responded_at": "2024-01-01T10:00:00Z"}])
    from survey_mart.plans.feed import validation_failures
    from survey_mart.schemas import FEED_PAGE
    from datetime import datetime
    pages = spark.createDataFrame([(1, datetime(2024, 1, 7), 0, 200, body)], FEED_PAGE)
    got = Counter(tuple(r) for r in validation_failures(pages).collect())
    want = expected([(1, 200, body)])
    assert got == want
    fields = {f for (_, _, _, f, _) in got}
    assert fields == {"id", "pulse_id", "pulse_window_number", "display_id", "responded_at",
                      "pulse_window_start_date", "responses_question_id", "sort_order", "number"}


def test_quarantine_holds_failing_submissions_whole(spark):
    from datetime import datetime

    from survey_mart.plans.runs import stage_feed
    from survey_mart.plans.store import TableStore
    from survey_mart.schemas import FEED_PAGE
    from survey_mart.sources.feed_pages import land_pages

    # Made-up page: one submission with a junk student number, one clean submission.
    answer = {"question_id": "7", "stem": "made up", "choices": [{"choice": "Agree",
                                                                "sort_order": "3",
                                                                "number": "4"}]}
    bad = {"id": "bad", "display_id": "n/a", "responded_at": "2024-01-01 10:00:00",
           "responses": [answer]}
    good = {"id": "good", "display_id": "17", "responded_at": "2024-01-01 11:00:00",
            "responses": [answer, answer]}
    pages = spark.createDataFrame(
        [(1, datetime(2024, 1, 7), 0, 200, json.dumps([bad, good]))], FEED_PAGE)
    store = TableStore.fresh(spark, "quarantine")
    staged, held = stage_feed(store, land_pages(pages), quarantine=True)
    assert (staged, held) == (2, 1)
    assert {r["id"] for r in store.read("staging").collect()} == {"good"}
    row = store.read_plain("quarantine").collect()[0]
    assert row["id"] == "bad" and len(row["responses"]) == 1
    assert [(f["field"], f["raw_value"]) for f in row["failures"]] == [("display_id", "n/a")]
