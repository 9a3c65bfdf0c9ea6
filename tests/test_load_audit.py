"""Quarantined submissions, the audit of weekly loads, and a SQL statement kept as a model step."""

import duckdb
from pyspark.sql import functions as F

from survey_mart import jobs
from survey_mart.plans.sql_steps import append_sql_step
from survey_mart.plans.store import TableStore, names_in
from survey_mart.schemas import MODEL_LOAD_ORDER
from survey_mart.settings import LoadSettings
from survey_mart.sources.feed_pages import land_pages
from survey_mart.sources.tables import TableFolder


def test_quarantined_submissions_name_every_failing_field_once(spark, odd):
    held = jobs.quarantined_submissions(spark, odd).cache()
    fed = held.where("source = 'feed_pages'").select("page_id", "submission_index", F.explode("failing_fields"))
    failures = jobs.validate_feed_submissions(spark, odd).select("page_id", "submission_index", "field").distinct()
    assert sorted(map(tuple, fed.collect())) == sorted(map(tuple, failures.collect()))
    recovered = land_pages(TableFolder(spark, odd).recovered_pages)
    assert 0 < held.where("source = 'recovered_pages'").count() < recovered.count()


def test_load_audit_has_each_table_of_each_run(spark, odd):
    rows = jobs.load_audit(spark, odd).collect()
    runs = TableFolder(spark, odd).feed_pages.select("fetched_at").distinct().count()
    assert len(rows) == len({(r["fetched_at"], r["table_name"]) for r in rows}) == runs * (len(MODEL_LOAD_ORDER) + 1)
    first = [r for r in rows if r["fetched_at"] == min(r["fetched_at"] for r in rows)]
    cursor = jobs.incremental_cursor(spark, odd).first()["next_after"]
    assert {r["started_from"] for r in first} == {cursor}
    staged = {r["load_id"]: r["rows_written"] for r in rows if r["table_name"] == "staging"}
    assert any(staged.values())
    assert all(staged[r["load_id"]] for r in rows if r["rows_written"])


def test_stored_statement_counts_what_belongs_to_each_survey(spark, odd, tmp_path):
    got = sorted(tuple(r) for r in jobs.survey_overview(spark, odd).collect())
    table = lambda name: f"'{odd}/{name}.parquet'"
    expected = duckdb.sql(f"""
        SELECT s.survey_key, s.name, s.window_end,
               (SELECT count(*) FROM {table('dim_question')} q WHERE q.survey_key = s.survey_key),
               (SELECT count(DISTINCT respondent_key) FROM {table('dim_respondent')} r WHERE r.survey_key = s.survey_key),
               (SELECT count(*) FROM {table('fact_response')} f WHERE f.question_key IN
                   (SELECT question_key FROM {table('dim_question')} q WHERE q.survey_key = s.survey_key))
        FROM {table('dim_survey')} s
        WHERE system = 'PulseApp' AND category = 'Pulse' AND school_year = 2024""").fetchall()
    assert got == sorted(expected) and got
    other = tmp_path / "survey_names.sql"
    other.write_text("SELECT DISTINCT name FROM dim_survey")
    store = jobs.seeded_store(spark, odd)
    assert append_sql_step(spark, store, other, LoadSettings()) == "survey_names"
    assert store.read_plain("survey_names").columns == ["name"]


def test_weekly_runs_write_no_copy_of_the_landed_history(spark, odd, monkeypatch):
    stores, fresh = [], TableStore.fresh
    monkeypatch.setattr(TableStore, "fresh", lambda *a, **k: stores.append(fresh(*a, **k)) or stores[-1])
    runs_done = jobs.load_audit(spark, odd).select("load_id").distinct().count()
    assert len(names_in(spark, f"{stores[0].root}/staging")) == runs_done
