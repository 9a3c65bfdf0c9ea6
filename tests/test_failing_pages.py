"""Pages that fail or are damaged never vanish in silence, and whole ones are never refused."""

import pytest

from survey_mart.sources.feed_pages import parsed_pages
from survey_mart.sources.paged_feed import PagedFeedReader

calls = {}


def flaky(page_no, params):
    """Made-up feed of four pages; pages 1 and 3 fail at first, page 2 as often as asked."""
    calls[page_no] = calls.get(page_no, 0) + 1
    if page_no == 3 and calls[page_no] == 1 or page_no == 0 and params["pulse_id"] == "unreachable":
        raise TimeoutError("token=abc")  # made up
    if page_no == 1 and calls[page_no] <= 2:
        return 500, "{}"
    if page_no == 2 and params["pulse_id"] == "broken":
        return 200, '[{"id": "cut'
    return 200, "[]" if page_no > 3 else '[{"id": "%d"}]' % page_no


def reader(monkeypatch, pulse_id):
    calls.clear()
    monkeypatch.setattr("survey_mart.sources.paged_feed._load", lambda path: flaky)
    return PagedFeedReader({"fetch": "unused", "backoff_seconds": "0", "pulse_id": pulse_id})


def test_a_page_that_recovers_is_read(monkeypatch):
    feed = reader(monkeypatch, "fine")
    rows = [row for part in feed.partitions() for row in feed.read(part)]
    assert [row[0] for row in rows] == [0, 1, 2, 3, 4]
    assert all(row[3] == 200 for row in rows)


def test_a_page_that_keeps_failing_is_an_error(monkeypatch):
    feed = reader(monkeypatch, "broken")
    with pytest.raises(RuntimeError, match="page 2"):
        [row for part in feed.partitions() for row in feed.read(part)]


def test_an_unreachable_feed_is_an_error_that_tells_no_secret(monkeypatch):
    with pytest.raises(RuntimeError, match="TimeoutError") as error:
        reader(monkeypatch, "unreachable").partitions()
    assert "abc" not in str(error.value)


def test_exactly_complete_arrays_are_usable(spark):
    # Made-up page bodies.
    bodies = {'[{"id": "a"}]': True, '\n [{"id": "a"}]\r\n': True, "[]": True, '[{"id": "c"}] junk]': False,
              '[{"id": "c"}': False, '{"error": "x"}': False, "[] []": False, "": False}
    rows = [(k, None, k, 200, body) for k, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, fetched_at timestamp, page_no int, http_status int, body string")
    found = {r.page_id: r.usable for r in parsed_pages(pages).collect()}
    assert [bool(found[k]) for k in range(len(bodies))] == list(bodies.values())
