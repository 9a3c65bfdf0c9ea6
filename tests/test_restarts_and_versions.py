"""Weekly runs that stop anywhere and start again, versions of all tables, and their clean-up."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from survey_mart import jobs
from survey_mart.plans import runs
from survey_mart.plans.store import TableStore, names_in
from survey_mart.schemas import MODEL_LOAD_ORDER

ALL = ["staging", *MODEL_LOAD_ORDER]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def contents(store):
    return {name: bag(store.read(name)) for name in ALL}


def new_store(spark, keep=None):
    store = TableStore.fresh(spark, "restarts", keep)
    store.seed(fx.empty_model(spark))
    return store


def weekly(spark, store, pages, weeks=0, **more):
    return runs.incremental_run(store, pages, fx.students(spark), fx.schools(spark), fx.SETTINGS,
                                fx.AS_OF + timedelta(weeks=weeks), **more)


class Stopped(Exception):
    pass


def test_a_run_stopped_anywhere_ends_like_one_that_was_not(spark, monkeypatch):
    pages = fx.pages(spark).checkpoint()
    whole = new_store(spark)
    weekly(spark, whole, pages, load_id="week", quarantine=True)
    want = contents(whole)
    assert all(want[name] for name in ALL)
    write, published = TableStore._write, TableStore.publish
    writes = Counter()

    def counted(self, name, rows, loads):
        part = write(self, name, rows, loads)  # the data is there, but the run stops before it takes note
        writes["now"] += 1
        if writes["now"] == writes["stop"]:
            raise Stopped(name)
        return part

    store, before = new_store(spark), None
    monkeypatch.setattr(TableStore, "_write", counted)
    for stop in range(1, 20):  # the k-th start stops at its k-th write
        writes["now"], writes["stop"] = 0, stop
        before = before or contents(store)
        try:
            weekly(spark, TableStore(spark, store.root), pages, load_id="week", quarantine=True)
            break
        except Stopped:
            assert contents(store) == before and store.unfinished()
    assert stop > 3
    assert contents(store) == want and store.unfinished() is None
    assert bag(runs.load_audit(store)) == bag(runs.load_audit(whole))

    monkeypatch.setattr(TableStore, "_write", write)
    store = new_store(spark)
    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "publish", lambda self: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            weekly(spark, store, pages)
    assert TableStore.publish is published and contents(store) == before
    counts = weekly(spark, TableStore(spark, store.root), pages)
    assert contents(store) == want and counts["fact_response"] == want["fact_response"].total()


def test_a_stopped_run_is_finished_before_the_next_begins(spark):
    pages = fx.pages(spark).checkpoint()
    store, whole = new_store(spark), new_store(spark)
    weekly(spark, whole, pages, load_id="first")
    store.pause_after = "staging"
    with pytest.raises(Exception, match="staging"):
        weekly(spark, store, pages, load_id="first")
    # A year later no window is recent any more: only the stopped run's own time loads these facts.
    counts = weekly(spark, TableStore(spark, store.root), pages, weeks=52, load_id="second")
    assert counts["staging"] == 0 and contents(store) == contents(whole)
    audit = {(r["load_id"], r["table_name"]): r for r in runs.load_audit(store).collect()}
    assert len(audit) == 2 * len(ALL)
    assert audit["first", "staging"]["started_from"] is None and audit["second", "staging"]["started_from"] is not None


def test_loading_the_same_id_again_replaces_its_record_and_held_back_submissions(spark):
    store = new_store(spark)
    bad = fx.pages(spark).select(*[F.regexp_replace(c, '"r2"', '""').alias(c) if c == "body" else c for c in fx.pages(spark).columns])
    weekly(spark, store, bad, load_id="one", quarantine=True)
    held = store.read_plain("quarantine").count()
    assert held
    weekly(spark, store, bad.where("false"), weeks=1, load_id="two", quarantine=True)
    assert store.read_plain("quarantine").count() == held
    weekly(spark, store, bad.where("false"), weeks=1, load_id="two", quarantine=True)
    assert runs.load_audit(store).count() == 2 * len(ALL)


def test_a_purge_that_stops_changes_nothing(spark, odd, monkeypatch):
    store = jobs.seeded_store(spark, odd)
    before = store.counts()
    write = TableStore._write

    def stop_at_facts(self, name, rows, loads):
        if name == "fact_response":
            raise Stopped
        return write(self, name, rows, loads)

    as_of = jobs.datetime(2024, 6, 9, 6)
    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "_write", stop_at_facts)
        with pytest.raises(Stopped):
            runs.purge_recent(store, jobs.DEFAULT, as_of)
    assert store.counts() == before
    removed = runs.purge_recent(store, jobs.DEFAULT, as_of)
    assert all(removed.values())
    assert {name: before[name] - n for name, n in removed.items()} == {name: store.counts()[name] for name in removed}


def test_versions_are_whole_and_storage_stays_bounded(spark):
    store = TableStore.fresh(spark, "versions", keep=3)
    row = lambda k: spark.range(1).select(F.lit(f"r{k}").alias("respondent_key"), F.lit("q").alias("question_key"),
                                          F.lit(str(k)).alias("response_orig"))
    folders, reader = [], None
    for k in range(14):
        with store.together({"as_of": f"2024-01-{k + 1:02}T00:00:00"}):
            store.replace("staging", spark.createDataFrame([], store.schema_of("staging")))
            store.write_rows("fact_response", row(k), f"load-{k}")
        if reader is not None:
            assert len(reader.collect()) == k  # opened before this version was published
        reader = store.read("fact_response")
        folders.append(len(names_in(spark, f"{store.root}/fact_response")))
    assert list(store.versions()) == [11, 12, 13] and max(folders) <= 12 and store.unused() == []
    assert len(names_in(spark, f"{store.root}/staging")) == 3
    assert [store.read("fact_response", version=v).count() for v in (11, 12, 13)] == [12, 13, 14]
    with pytest.raises(ValueError, match="version 10"):
        store.read("fact_response", version=10)
    assert {r["fetched_at"].day for r in runs.version_counts(store).collect()} == {12, 13, 14}
    # Replacing one load reaches into merged folders and leaves the others alone.
    assert store.write_rows("fact_response", row(99), "load-2") == 1
    assert Counter(r["response_orig"] for r in store.read("fact_response").collect()) == Counter(
        [str(k) for k in range(14) if k != 2] + ["99"])
    # Another process lists what it may not delete.
    later = TableStore(spark, store.root, keep=1)
    later.write_rows("fact_response", row(100))
    assert later.unused() and list(later.versions()) == [15]
