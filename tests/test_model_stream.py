"""The streaming model load adds what one batch load would, however the pages are cut."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from survey_mart import jobs
from survey_mart.operators.flatten import flatten_submissions
from survey_mart.plans import runs
from survey_mart.plans.feed import clean_and_quarantined
from survey_mart.plans.store import scratch_root
from survey_mart.schemas import MODEL_LOAD_ORDER
from survey_mart.sources.feed_pages import land_pages
from survey_mart.sources.tables import TableFolder
from survey_mart.streaming.model_stream import ModelStream

AS_OF = jobs.datetime(2025, 6, 1, 6)


@pytest.fixture(scope="module")
def pages(spark, odd):
    """Pages with submissions of all years, some of them damaged."""
    t = TableFolder(spark, odd)
    return t.feed_pages.unionByName(t.recovered_pages).checkpoint()


def load_at_once(spark, odd, pages):
    """Rows a batch load appends, its facts, and how many submissions it holds back."""
    t = TableFolder(spark, odd)
    clean, held = clean_and_quarantined(land_pages(pages))
    store = jobs.seeded_store(spark, odd)
    store.replace("staging", flatten_submissions(clean))
    counts = runs.load_model(store, store.read("staging"), t.students, t.schools, jobs.DEFAULT, AS_OF, load_id="all")
    facts = store.read("fact_response", with_load_id=True).where("load_id = 'all'")
    return counts, Counter(tuple(r) for r in facts.select("respondent_key", F.lower(F.rtrim("response_orig"))).collect()), held.count()


@pytest.fixture(scope="module")
def batch(spark, odd, pages):
    return load_at_once(spark, odd, pages)


@pytest.mark.parametrize("cut", ["page_id % 3", "-(page_id % 4)", "-page_id % 2"])
def test_cuts_and_repeated_batches_do_not_change_the_model(spark, odd, pages, batch, cut):
    t = TableFolder(spark, odd)
    root = f"{scratch_root(spark)}/model-stream-{uuid.uuid4().hex}"
    start = lambda: ModelStream(root, {name: getattr(t, name) for name in MODEL_LOAD_ORDER}, t.students, t.schools,
                                jobs.DEFAULT, AS_OF)
    parts = sorted(r[0] for r in pages.selectExpr(f"{cut} AS part").distinct().collect())
    for number, part in enumerate(parts):
        own = pages.where(F.expr(cut) == part)
        start().load(own, number)
        if number == len(parts) // 2:
            start().load(own, number)  # a batch whose end was not noted before a stop comes again
    counts, facts, held = batch
    stream = start()
    assert stream.counts() == counts and counts["fact_response"]
    assert Counter(tuple(r) for r in stream.added("fact_response").select(
        "respondent_key", F.lower(F.rtrim("response_orig"))).collect()) == facts
    assert spark.read.parquet(f"{root}/quarantine").count() == held


def test_stream_of_landing_pages_gives_the_batch_load(spark, odd):
    batch = load_at_once(spark, odd, TableFolder(spark, odd).feed_pages)
    assert {r["table_name"]: r["rows_written"] for r in jobs.stream_model_load(spark, odd).collect()} == batch[0]
