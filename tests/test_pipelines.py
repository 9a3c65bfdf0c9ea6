"""Whole runs: staging replacement, load ids, restart, purge, replay, incremental no-op."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from survey_mart import jobs
from survey_mart.operators.flatten import flatten_submissions
from survey_mart.plans import runs
from survey_mart.plans.store import TableStore
from survey_mart.schemas import MODEL_LOAD_ORDER
from survey_mart.settings import LoadSettings
from survey_mart.sources.tables import TableFolder


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_staging_is_replaced_whole_and_kept_when_empty(spark):
    store = TableStore.fresh(spark, "staging")
    first = flatten_submissions(fx.landed(spark))
    store.replace("staging", first)
    second = first.where(F.col("id") == "r1")
    assert store.replace("staging", second, keep_if_empty=True) == 2
    assert bag(store.read("staging")) == bag(second)
    assert store.replace("staging", second.where(F.lit(False)), keep_if_empty=True) == 0
    assert bag(store.read("staging")) == bag(second)


def test_a_run_that_stops_before_publishing_leaves_staging_and_cursor(spark, monkeypatch):
    store = TableStore.fresh(spark, "stopped")
    store.replace("staging", flatten_submissions(fx.landed(spark)))
    rows, cursor = bag(store.read("staging")), runs.next_cursor(store.read("staging"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.replace("staging", store.read("staging").where(F.col("id") == "r1"))
    reopened = TableStore(spark, store.root)
    assert bag(reopened.read("staging")) == rows
    assert runs.next_cursor(reopened.read("staging")) == cursor
    assert reopened.replace("staging", reopened.read("staging").where(F.col("id") == "r1")) == 2
    assert store.read("staging").count() == 2


def test_staging_overwrite_job_reads_back_flattened_rows(spark, odd):
    got = jobs.staging_overwrite(spark, odd)
    assert bag(got) == bag(jobs.flatten_responses(spark, odd))


def test_fact_load_by_id_is_idempotent(spark, odd):
    table = jobs.fact_load_by_id(spark, odd)
    given = TableFolder(spark, odd).fact_response
    fresh = jobs.fact_response(spark, odd)
    assert table.where(F.col("load_id").isNull()).count() == given.count()
    assert bag(table.where(F.col("load_id") == "run-2025-06-01").drop("load_id")) == bag(fresh)


def test_restart_with_load_id_equals_one_uninterrupted_load(spark, odd):
    t = TableFolder(spark, odd)
    resumed = {r["table_name"]: r["total_rows"]
               for r in jobs.resume_model_load(spark, odd).collect()}
    store = jobs.seeded_store(spark, odd, with_staging=True)
    runs.load_model(store, store.read("staging"), t.students, t.schools, LoadSettings(),
                    datetime(2025, 6, 1, 6), load_id="once")
    assert resumed == store.counts()


def test_purge_removes_recent_surveys_and_dependents_once(spark, odd):
    store = jobs.seeded_store(spark, odd)
    as_of = datetime(2024, 6, 9, 6)
    removed = runs.purge_recent(store, LoadSettings(), as_of)
    assert removed["dim_survey"] > 0 and removed["fact_response"] > 0
    again = runs.purge_recent(store, LoadSettings(), as_of)
    assert again == {"dim_survey": 0, "dim_question": 0, "dim_respondent": 0, "fact_response": 0}
    recent = store.read("dim_survey").where(
        (F.col("system") == "PulseApp") & (F.col("category") == "Pulse")
        & (F.col("window_end") > F.lit(datetime(2024, 6, 2, 6)).cast("timestamp_ntz")))
    assert recent.count() == 0


@pytest.mark.parametrize("by_name", [False, True])
def test_one_pass_replay_equals_run_by_run_replay(spark, odd, by_name):
    settings = LoadSettings(survey_known_by_name=by_name)
    t = TableFolder(spark, odd)
    landed = t.pulse_responses
    times = [r[0] for r in landed.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    # A handful of landing runs spread over the history keeps the run-by-run side quick.
    chosen = times[:: max(1, len(times) // 4)][:4] + times[-2:]
    some = landed.where(F.col("fetched_at").isin(chosen))
    a = jobs.seeded_store(spark, odd)
    b = jobs.seeded_store(spark, odd)
    runs.weekly_replay_run_by_run(a, some, t.students, t.schools, settings)
    runs.weekly_replay(b, some, t.students, t.schools, settings)
    for name in MODEL_LOAD_ORDER:
        assert bag(a.read(name)) == bag(b.read(name)), name


def test_incremental_run_with_nothing_new_is_a_no_op(spark, odd):
    t = TableFolder(spark, odd)
    store = jobs.seeded_store(spark, odd, with_staging=True)
    before = bag(store.read("staging"))
    pages = t.feed_pages.where(F.lit(False))
    counts = runs.incremental_run(store, pages, t.students, t.schools, LoadSettings(),
                                  datetime(2025, 6, 1, 6))
    assert set(counts.values()) == {0}
    assert bag(store.read("staging")) == before


def test_incremental_run_reads_only_feed_after_the_cursor(spark, odd):
    counts = {r["table_name"]: r["rows_written"] for r in jobs.incremental_run(spark, odd).collect()}
    assert counts["staging"] > 0
    assert list(counts) == ["staging"] + MODEL_LOAD_ORDER
