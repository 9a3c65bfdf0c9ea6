"""Runnable jobs over a folder of Parquet tables, one function per job.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``pulse_responses``, ``feed_pages``, ``students``, ``schools`` and the model
tables ``dim_survey``, ``dim_respondent``, ``dim_response_item``,
``dim_question``, ``fact_response``) and returns a DataFrame. Run-time
parameters are keyword arguments with the site's usual values.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from survey_mart.operators.flatten import flatten_submissions, with_response_count
from survey_mart.plans import (adjusted, diagnostics, feed, identity, inference, model, repair, reports, research, runs,
                               themes)
from survey_mart.plans.sql_steps import STEPS, append_sql_step
from survey_mart.plans.store import RunPaused, TableStore, scratch_root
from survey_mart.schemas import FACT_RESPONSE, MODEL_LOAD_ORDER, STAGING, SUBMISSION_FIELDS
from survey_mart.settings import LoadSettings
from survey_mart.sources.feed_pages import land_pages, rejected_pages
from survey_mart.sources.landed import of_survey, responded_on_or_after
from survey_mart.sources.tables import TableFolder, grouping_tasks, table_path
from survey_mart.streaming import feed_stream
from survey_mart.streaming.model_stream import ModelStream

DEFAULT = LoadSettings()


def staging_of(spark: SparkSession, folder: str, keep_empty: bool = False) -> DataFrame:
    """Staging rows of every landed submission in the folder."""
    return flatten_submissions(TableFolder(spark, folder).pulse_responses, keep_empty=keep_empty)


# ---- staging ------------------------------------------------------------------------------

def flatten_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed submission flattened to typed staging rows, one per selected choice."""
    return staging_of(spark, folder)


def flatten_keep_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows that also keep answers without choices and submissions without answers."""
    return staging_of(spark, folder, keep_empty=True)


def load_timestamp(spark: SparkSession, folder: str,
                   as_of: datetime = datetime(2025, 6, 1, 6, 0, 0)) -> DataFrame:
    """Staging rows stamped with the run time in ``last_updated``."""
    return flatten_submissions(TableFolder(spark, folder).pulse_responses, load_time=as_of)


def incremental_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Next run's fetch cursor: the day after the latest response in staging."""
    return model.latest_landed_response(TableFolder(spark, folder).pulse_responses)


# ---- model loads ----------------------------------------------------------------------------

def dim_survey(spark: SparkSession, folder: str, settings: LoadSettings = DEFAULT) -> DataFrame:
    """New survey-window rows whose end date the survey dimension does not hold yet."""
    t = TableFolder(spark, folder)
    return model.new_surveys(staging_of(spark, folder), t.dim_survey, settings)


def dim_survey_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """New survey-window rows, a window known only when end date and name both match."""
    return dim_survey(spark, folder, LoadSettings(survey_known_by_name=True))


def dim_respondent(spark: SparkSession, folder: str,
                   settings: LoadSettings = DEFAULT) -> DataFrame:
    """New respondent-per-survey rows enriched from the roster and schools."""
    t = TableFolder(spark, folder)
    return model.new_respondents(staging_of(spark, folder), t.dim_survey, t.students, t.schools,
                                 t.dim_respondent, settings)


def dim_response_item(spark: SparkSession, folder: str,
                      settings: LoadSettings = DEFAULT) -> DataFrame:
    """New answer labels, with unknown scale type."""
    t = TableFolder(spark, folder)
    return model.new_response_items(staging_of(spark, folder), t.dim_response_item, settings)


def dim_question(spark: SparkSession, folder: str, settings: LoadSettings = DEFAULT) -> DataFrame:
    """New question-per-survey rows typed from the answer items people picked."""
    t = TableFolder(spark, folder)
    return model.new_questions(staging_of(spark, folder), t.dim_survey, t.dim_response_item,
                               t.dim_question, settings)


def fact_response(spark: SparkSession, folder: str,
                  as_of: datetime = datetime(2024, 6, 9, 6, 0, 0),
                  settings: LoadSettings = DEFAULT) -> DataFrame:
    """Fact rows for choices resolving to a survey, question and respondent in a recent window."""
    t = TableFolder(spark, folder)
    return model.fact_rows(staging_of(spark, folder), t.dim_survey, t.dim_question,
                           t.dim_respondent, settings, as_of)


def fact_backfill(spark: SparkSession, folder: str, settings: LoadSettings = DEFAULT) -> DataFrame:
    """Fact rows for every window, with no look-back bound."""
    t = TableFolder(spark, folder)
    return model.fact_rows(staging_of(spark, folder), t.dim_survey, t.dim_question,
                           t.dim_respondent, settings, as_of=None)


# ---- data-quality checks ---------------------------------------------------------------------

def survey_lookup(spark: SparkSession, folder: str, settings: LoadSettings = DEFAULT) -> DataFrame:
    """Each survey name and window end of staging with the survey key it resolves to."""
    t = TableFolder(spark, folder)
    return diagnostics.survey_lookup(staging_of(spark, folder), t.dim_survey, settings)


def survey_window_conflicts(spark: SparkSession, folder: str,
                            settings: LoadSettings = DEFAULT) -> DataFrame:
    """Window end dates shared by several surveys, which the end-date check silently drops."""
    t = TableFolder(spark, folder)
    return diagnostics.survey_window_conflicts(staging_of(spark, folder), t.dim_survey, settings)


def unloadable_questions(spark: SparkSession, folder: str,
                         settings: LoadSettings = DEFAULT) -> DataFrame:
    """Questions of staging that can never get a question row, with the reason."""
    t = TableFolder(spark, folder)
    return diagnostics.unloadable_questions(staging_of(spark, folder), t.dim_survey,
                                            t.dim_response_item, t.dim_question, settings)


def unmatched_respondents(spark: SparkSession, folder: str,
                          settings: LoadSettings = DEFAULT) -> DataFrame:
    """Participants who get no respondent row, with the first reason they are dropped."""
    t = TableFolder(spark, folder)
    return diagnostics.unmatched_respondents(staging_of(spark, folder), t.students, t.schools,
                                             settings)


def roster_placement(spark: SparkSession, folder: str,
                     settings: LoadSettings = DEFAULT) -> DataFrame:
    """Every roster student placed in schools by campus and inclusive grade band."""
    t = TableFolder(spark, folder)
    return diagnostics.roster_placement(t.students, t.schools, settings)


def overlapping_grade_bands(spark: SparkSession, folder: str,
                            settings: LoadSettings = DEFAULT) -> DataFrame:
    """Students placed in more than one school."""
    t = TableFolder(spark, folder)
    return diagnostics.overlapping_grade_bands(t.students, t.schools, settings)


def case_twin_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of participant ids that differ only in letter case."""
    return diagnostics.case_twin_participants(TableFolder(spark, folder).pulse_responses)


def untyped_response_items(spark: SparkSession, folder: str,
                           settings: LoadSettings = DEFAULT) -> DataFrame:
    """Choice labels of staging without a typed scale item."""
    t = TableFolder(spark, folder)
    return diagnostics.untyped_response_items(staging_of(spark, folder), t.dim_response_item,
                                              settings)


def orphan_facts(spark: SparkSession, folder: str, settings: LoadSettings = DEFAULT) -> DataFrame:
    """Fact rows whose question or respondent is missing from its dimension."""
    t = TableFolder(spark, folder)
    return diagnostics.orphan_facts(t.fact_response, t.dim_question, t.dim_respondent, settings)


def duplicate_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows loaded more than once."""
    return diagnostics.duplicate_facts(TableFolder(spark, folder).fact_response)


# ---- reports ---------------------------------------------------------------------------------

def favorable_rate_by_question(spark: SparkSession, folder: str,
                               settings: LoadSettings = DEFAULT) -> DataFrame:
    """Share of favourable answers per loaded question."""
    t = TableFolder(spark, folder)
    return reports.favorable_rate_by_question(t.fact_response, t.dim_question,
                                              t.dim_response_item, settings)


def response_distribution(spark: SparkSession, folder: str,
                          settings: LoadSettings = DEFAULT) -> DataFrame:
    """Count and share of each answer label per loaded question."""
    t = TableFolder(spark, folder)
    return reports.response_distribution(t.fact_response, t.dim_question, settings)


def participation_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions, participants and empty submissions per survey window."""
    return reports.participation_by_window(TableFolder(spark, folder).pulse_responses)


def participation_rate_by_school(spark: SparkSession, folder: str,
                                 settings: LoadSettings = DEFAULT) -> DataFrame:
    """Respondents per survey and school against the students placed there."""
    t = TableFolder(spark, folder)
    return reports.participation_rate_by_school(t.dim_respondent, t.students, t.schools, settings)


def favorable_rate_by_subgroup(spark: SparkSession, folder: str,
                               settings: LoadSettings = DEFAULT) -> DataFrame:
    """Favourable share per survey and demographic subgroup."""
    t = TableFolder(spark, folder)
    return reports.favorable_rate_by_subgroup(t.fact_response, t.dim_question,
                                              t.dim_response_item, t.dim_respondent, settings)


def domain_scores(spark: SparkSession, folder: str, settings: LoadSettings = DEFAULT) -> DataFrame:
    """Mean scale value per survey and question domain."""
    t = TableFolder(spark, folder)
    return reports.domain_scores(t.fact_response, t.dim_question, t.dim_response_item, settings)


def favorable_trend_by_question(spark: SparkSession, folder: str,
                                settings: LoadSettings = DEFAULT) -> DataFrame:
    """Favourable share of each question across successive windows, with the change."""
    t = TableFolder(spark, folder)
    return reports.favorable_trend_by_question(t.fact_response, t.dim_question,
                                               t.dim_response_item, t.dim_survey, settings)


def needs_assistance_followup(spark: SparkSession, folder: str,
                              as_of: datetime = datetime(2025, 6, 1, 6, 0, 0),
                              settings: LoadSettings = DEFAULT) -> DataFrame:
    """Students who asked for help in the last two weeks, latest request first."""
    t = TableFolder(spark, folder)
    return reports.needs_assistance_followup(t.pulse_responses, t.students, t.schools, as_of,
                                             settings)


def comments_export(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text comments with their question, naming only respondents who agreed."""
    return reports.comments_export(TableFolder(spark, folder).pulse_responses)


def comment_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text comments grouped by what they are about, with the words that mark each theme."""
    comments = reports.comments_export(TableFolder(spark, folder).pulse_responses)
    return themes.comment_themes(comments.drop("participant_id"))


def multi_select_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each option of a select-all question is chosen."""
    return reports.multi_select_counts(staging_of(spark, folder), grouping_tasks(TableFolder(spark, folder).pulse_responses))


def skip_rate_by_question(spark: SparkSession, folder: str) -> DataFrame:
    """Share of skipped answers per window and question."""
    return reports.skip_rate_by_question(TableFolder(spark, folder).pulse_responses)


def approx_distinct_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct participants per survey window."""
    return reports.approx_distinct_respondents(TableFolder(spark, folder).pulse_responses)


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of the chosen scale number per question."""
    return reports.approx_value_quantiles(staging_of(spark, folder))


def stratified_sample_submissions(spark: SparkSession, folder: str, fraction: float = 0.1,
                                  seed: int = 7) -> DataFrame:
    """A reproducible sample of submission ids, with every landed copy of each."""
    landed = TableFolder(spark, folder).pulse_responses
    return with_response_count(reports.sample_submissions(landed, fraction, seed))


def source_after_filter(spark: SparkSession, folder: str, after: str = "2025-01-06") -> DataFrame:
    """Landed submissions responded on or after a date, as the feed's date parameter reads."""
    landed = TableFolder(spark, folder).pulse_responses
    return with_response_count(responded_on_or_after(landed, after))


def source_survey_filter(spark: SparkSession, folder: str, pulse_id: int = 12,
                         pulse_window_id: int | None = None) -> DataFrame:
    """Landed submissions of one survey (and window), as the feed's survey filters read."""
    landed = TableFolder(spark, folder).pulse_responses
    return with_response_count(of_survey(landed, pulse_id, pulse_window_id))


def page_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed submissions and staging rows per landing run and page."""
    return reports.page_row_counts(TableFolder(spark, folder).pulse_responses)


# ---- fetched feed pages ----------------------------------------------------------------------

def land_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions of every usable fetched page, with the page they came from."""
    fed = land_pages(TableFolder(spark, folder).feed_pages)
    return with_response_count(fed.drop("submission_index"))


def rejected_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched page rows that give no submissions, with the reason."""
    return rejected_pages(TableFolder(spark, folder).feed_pages)


def feed_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetched page: usable or not, end of feed or not, submissions and staging rows."""
    return feed.feed_page_counts(TableFolder(spark, folder).feed_pages)


def feed_run_page_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch run: the first empty page, data pages before it, pages fetched again."""
    return feed.feed_run_page_count(TableFolder(spark, folder).feed_pages)


def validate_feed_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of a fed submission that cannot be converted, naming its field.

    The fed submissions are staged with quarantine on: failing submissions are
    written whole to the quarantine table, clean ones to staging, and the failures
    are read back from the quarantine table.
    """
    store = TableStore.fresh(spark, "validated")
    runs.stage_feed(store, land_pages(TableFolder(spark, folder).feed_pages), quarantine=True)
    held = store.read_plain("quarantine")
    return held.select("page_id", "submission_index", "id", F.explode("failures").alias("f")
                       ).select("page_id", "submission_index", "id", "f.field", "f.raw_value")


def quarantined_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Every submission held back by validation, whole, with its failing fields.

    Covers the pages fetched last and those the service exported again after an outage.
    The quarantine table keeps the nested answers; here their number is shown.
    """
    t = TableFolder(spark, folder)
    fed = [land_pages(pages).withColumn("source", F.lit(source)) for source, pages in
           [("feed_pages", t.feed_pages), ("recovered_pages", t.recovered_pages)]]
    store = TableStore.fresh(spark, "quarantined")
    runs.stage_feed(store, fed[0].unionByName(fed[1]), quarantine=True)
    return with_response_count(store.read_plain("quarantine")).select(
        "source", "page_id", "submission_index", "fetched_at", "page_no",
        F.array_sort(F.array_distinct("failures.field")).alias("failing_fields"),
        *SUBMISSION_FIELDS, "response_count")


def dedupe_resent_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per submission id across landed history and the new feed."""
    t = TableFolder(spark, folder)
    return feed.dedupe_resent(t.pulse_responses, t.feed_pages)


def late_responses(spark: SparkSession, folder: str, settings: LoadSettings = DEFAULT) -> DataFrame:
    """Fed submissions older than the incremental cursor, which a weekly run never fetches."""
    t = TableFolder(spark, folder)
    cursor = model.latest_landed_response(t.pulse_responses).first()["next_after"]
    return feed.late_responses(t.feed_pages, t.pulse_responses, cursor, settings.broadcast_max_rows)


# ---- whole runs --------------------------------------------------------------------------------

def seeded_store(spark: SparkSession, folder: str, with_staging: bool = False,
                 keep: int | None = None) -> TableStore:
    """A fresh table store over the folder's model tables (and with its staging).

    The folder's tables are read in place as the store's base; the store writes
    only under its own root.
    """
    t = TableFolder(spark, folder)
    store = TableStore.fresh(spark, keep=keep)
    store.overlay({name: getattr(t, name) for name in MODEL_LOAD_ORDER})
    if with_staging:
        runs.write_staging(store, staging_of(spark, folder))
    return store


def weekly_store(spark: SparkSession, folder: str, keep: int | None = None) -> TableStore:
    """The store a weekly run finds: the folder's model tables, and the landed history as staging.

    A run needs only the latest response time of that staging before it replaces it, so
    staging is read in place too. This state is the store's first version.
    """
    store = seeded_store(spark, folder, keep=keep)
    store.overlay({"staging": staging_of(spark, folder)})
    with store.together():
        pass
    return store


def _counts(spark: SparkSession, counts: dict[str, int], column: str) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()],
                                 f"table_name string, {column} bigint")


def staging_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a staging table holding an earlier run with this run's rows, then read it back."""
    t = TableFolder(spark, folder)
    store = TableStore.fresh(spark)
    store.replace("staging", flatten_submissions(land_pages(t.feed_pages)))
    store.replace("staging", staging_of(spark, folder), keep_if_empty=True)
    return store.read("staging")


def load_model(spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 6, 1, 6, 0, 0),
               settings: LoadSettings = DEFAULT) -> DataFrame:
    """Load the star schema from staging: four dimensions then facts; rows appended per table."""
    t = TableFolder(spark, folder)
    store = seeded_store(spark, folder, with_staging=True)
    counts = runs.load_model(store, store.read("staging"), t.students, t.schools, settings, as_of)
    return _counts(spark, counts, "rows_written")


def incremental_run(spark: SparkSession, folder: str,
                    as_of: datetime = datetime(2025, 6, 1, 6, 0, 0),
                    settings: LoadSettings = DEFAULT) -> DataFrame:
    """The weekly run over the fetched feed pages, after the landed history as staging."""
    t = TableFolder(spark, folder)
    store = weekly_store(spark, folder)
    counts = runs.incremental_run(store, t.feed_pages, t.students, t.schools, settings, as_of)
    return _counts(spark, counts, "rows_written")


def load_audit(spark: SparkSession, folder: str, settings: LoadSettings = DEFAULT) -> DataFrame:
    """Start cursor and rows written per table of every weekly run over the fetched pages."""
    t = TableFolder(spark, folder)
    store = weekly_store(spark, folder)
    for run in runs.landing_runs(t.feed_pages):
        runs.incremental_run(store, runs.landed_in_run(t.feed_pages, run), t.students, t.schools, settings,
                             run, f"run-{run.isoformat()}", quarantine=True)
    return runs.load_audit(store)


def resume_incremental_run(spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 6, 1, 6, 0, 0),
                           settings: LoadSettings = DEFAULT, stopped_after: str = "dim_respondent") -> DataFrame:
    """Table sizes after a weekly run that stopped behind one of its steps was started again."""
    t = TableFolder(spark, folder)
    store = weekly_store(spark, folder)
    start = lambda: runs.incremental_run(store, t.feed_pages, t.students, t.schools, settings, as_of)
    store.pause_after = stopped_after
    try:
        start()
    except RunPaused:
        store.pause_after = None
        start()
    return _counts(spark, {"staging": store.read("staging").count(), **store.counts()}, "total_rows")


def model_versions(spark: SparkSession, folder: str, keep: int = 4, settings: LoadSettings = DEFAULT) -> DataFrame:
    """Table sizes in the last versions of the model, after one version for every weekly run over the fetched pages."""
    t = TableFolder(spark, folder)
    store = weekly_store(spark, folder, keep=keep)
    for run in runs.landing_runs(t.feed_pages):
        runs.incremental_run(store, runs.landed_in_run(t.feed_pages, run), t.students, t.schools, settings,
                             run, f"run-{run.isoformat()}", quarantine=True)
    return runs.version_counts(store)


def survey_overview(spark: SparkSession, folder: str, school_year: int = 2024,
                    settings: LoadSettings = DEFAULT) -> DataFrame:
    """A stored SQL statement run as a further model step: one school year's surveys in numbers."""
    store = seeded_store(spark, folder)
    name = append_sql_step(spark, store, STEPS / "survey_overview.sql", settings, {"school_year": school_year})
    return store.read_plain(name)


def full_reload(spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 6, 1, 6, 0, 0),
                settings: LoadSettings = DEFAULT) -> DataFrame:
    """Full reload of landed history and fetched pages, appending missing model rows."""
    t = TableFolder(spark, folder)
    store = seeded_store(spark, folder)
    counts = runs.full_reload(store, t.pulse_responses, t.feed_pages, t.students, t.schools,
                              settings, as_of)
    return _counts(spark, counts, "rows_written")


def fact_load_by_id(spark: SparkSession, folder: str, load_id: str = "run-2025-06-01",
                    as_of: datetime = datetime(2024, 6, 9, 6, 0, 0),
                    settings: LoadSettings = DEFAULT) -> DataFrame:
    """The fact table after loading the same facts twice under one load id."""
    t = TableFolder(spark, folder)
    store = seeded_store(spark, folder, with_staging=True)
    for _ in range(2):
        runs.load_model(store, store.read("staging"), t.students, t.schools, settings, as_of,
                        load_id=load_id, steps=["fact_response"])
    return store.read("fact_response", with_load_id=True)


def resume_model_load(spark: SparkSession, folder: str,
                      as_of: datetime = datetime(2025, 6, 1, 6, 0, 0),
                      settings: LoadSettings = DEFAULT) -> DataFrame:
    """Table sizes after a load stopped before its fact step is restarted with its load id."""
    t = TableFolder(spark, folder)
    store = seeded_store(spark, folder, with_staging=True)
    load_id = f"model-{as_of:%Y%m%dT%H%M%S}"
    runs.load_model(store, store.read("staging"), t.students, t.schools, settings, as_of,
                    load_id=load_id, steps=MODEL_LOAD_ORDER[:4])
    runs.load_model(store, store.read("staging"), t.students, t.schools, settings, as_of,
                    load_id=load_id)
    return _counts(spark, store.counts(), "total_rows")


def purge_recent(spark: SparkSession, folder: str, as_of: datetime = datetime(2024, 6, 9, 6, 0, 0),
                 settings: LoadSettings = DEFAULT) -> DataFrame:
    """Rows removed per table when the last week's surveys are purged."""
    store = seeded_store(spark, folder)
    return _counts(spark, runs.purge_recent(store, settings, as_of), "rows_removed")


def purge_and_reload(spark: SparkSession, folder: str,
                     as_of: datetime = datetime(2024, 6, 9, 6, 0, 0),
                     settings: LoadSettings = DEFAULT) -> DataFrame:
    """Table sizes after purging the last week and reloading that week's landing run."""
    t = TableFolder(spark, folder)
    store = seeded_store(spark, folder)
    counts = runs.purge_and_reload(store, t.pulse_responses, t.students, t.schools, settings,
                                   as_of)
    return _counts(spark, counts, "total_rows")


def repair_facts(spark: SparkSession, folder: str, settings: LoadSettings = DEFAULT) -> DataFrame:
    """Answers that the fact table held too often or too seldom, after mending it from the landed history."""
    return repair.repair_facts(seeded_store(spark, folder), TableFolder(spark, folder).pulse_responses, settings)


def weekly_replay(spark: SparkSession, folder: str, settings: LoadSettings = DEFAULT) -> DataFrame:
    """Table sizes after replaying every landed weekly run in order."""
    t = TableFolder(spark, folder)
    store = seeded_store(spark, folder)
    counts = runs.weekly_replay(store, t.pulse_responses, t.students, t.schools, settings)
    return _counts(spark, counts, "total_rows")


# ---- streaming -----------------------------------------------------------------------------------

def _stream_root(spark: SparkSession, name: str) -> str:
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def _pages_stream(spark: SparkSession, folder: str) -> DataFrame:
    # The file source lists a folder or a pattern; this pattern matches the one table file.
    return feed_stream.page_stream(spark, table_path(folder, "feed_page[s]"))


def _run_twice(start) -> None:
    """Run a stream to the end of what has landed, then restart it from its checkpoint.

    The second start finds its progress in the checkpoint and processes nothing again.
    """
    for _ in range(2):
        feed_stream.run_until_caught_up(start())


def stream_flatten_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows (with page id) written by the streaming flatten, across a restart."""
    root = _stream_root(spark, "stream-flatten")
    _run_twice(lambda: feed_stream.flatten_feed(
        _pages_stream(spark, folder), f"{root}/staging", f"{root}/rejected",
        f"{root}/checkpoint"))
    schema = T.StructType([T.StructField("page_id", T.LongType())] + list(STAGING.fields))
    return feed_stream.read_batches(spark, f"{root}/staging", schema)


def stream_dedupe_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Each fed submission id passed on once, the first time the stream sees it."""
    root = _stream_root(spark, "stream-dedupe")
    _run_twice(lambda: feed_stream.append_stream(
        feed_stream.first_submissions(_pages_stream(spark, folder)), f"{root}/out",
        f"{root}/checkpoint"))
    return feed_stream.read_batches(spark, f"{root}/out", feed_stream.DEDUPE_SCHEMA)


def stream_assistance_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per participant and window, raised by their first fed request for help."""
    root = _stream_root(spark, "stream-alerts")
    _run_twice(lambda: feed_stream.append_stream(
        feed_stream.assistance_alerts(_pages_stream(spark, folder)), f"{root}/out",
        f"{root}/checkpoint"))
    alerts = feed_stream.read_batches(spark, f"{root}/out", feed_stream.ALERT_SCHEMA)
    return alerts.drop("submission_index")


def stream_window_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct fed submissions and participants per window and response day."""
    root = _stream_root(spark, "stream-counts")
    for name, which in (("ids", 0), ("people", 1)):
        _run_twice(lambda name=name, which=which: feed_stream.append_stream(
            feed_stream.window_day_keys(_pages_stream(spark, folder))[which],
            f"{root}/{name}", f"{root}/checkpoint-{name}"))
    ids_schema = T.StructType([T.StructField("pulse_window_id", T.LongType()),
                               T.StructField("response_date", T.DateType()),
                               T.StructField("id", T.StringType())])
    people_schema = T.StructType([T.StructField("pulse_window_id", T.LongType()),
                                  T.StructField("response_date", T.DateType()),
                                  T.StructField("participant_id", T.StringType())])
    return feed_stream.window_day_counts(
        feed_stream.read_batches(spark, f"{root}/ids", ids_schema),
        feed_stream.read_batches(spark, f"{root}/people", people_schema))


def stream_fact_load(spark: SparkSession, folder: str, settings: LoadSettings = DEFAULT) -> DataFrame:
    """Fact rows appended by the stream for fed submissions resolving to the dimensions."""
    t = TableFolder(spark, folder)
    root = _stream_root(spark, "stream-facts")
    _run_twice(lambda: feed_stream.append_stream(
        feed_stream.fact_stream(_pages_stream(spark, folder), t.dim_survey, t.dim_question,
                                t.dim_respondent, settings),
        f"{root}/out", f"{root}/checkpoint"))
    schema = T.StructType([T.StructField("page_id", T.LongType())] + list(FACT_RESPONSE.fields))
    return feed_stream.read_batches(spark, f"{root}/out", schema)


def stream_model_load(spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 6, 1, 6, 0, 0),
                      settings: LoadSettings = DEFAULT) -> DataFrame:
    """Rows that the streaming load of the whole model added per table, across a restart."""
    t = TableFolder(spark, folder)
    root = _stream_root(spark, "stream-model")
    stream = ModelStream(f"{root}/tables", {name: getattr(t, name) for name in MODEL_LOAD_ORDER}, t.students, t.schools,
                         settings, as_of)
    _run_twice(lambda: stream.start(_pages_stream(spark, folder), f"{root}/checkpoint"))
    return _counts(spark, stream.counts(), "rows_written")


# ---- research ----------------------------------------------------------------------------------

def nonresponse_weights(spark: SparkSession, folder: str, settings: LoadSettings = DEFAULT) -> DataFrame:
    """Weights that make each year's respondents mirror the district roster."""
    t = TableFolder(spark, folder)
    return research.nonresponse_weights(t.dim_respondent, t.dim_survey, t.students, settings)


def adjusted_favorable_rates(spark: SparkSession, folder: str, settings: LoadSettings = DEFAULT) -> DataFrame:
    """Each student's favourable share in a school year as if all had answered every question."""
    return adjusted.adjusted_favorable_rates(TableFolder(spark, folder).pulse_responses, settings)


def research_extract(spark: SparkSession, folder: str, secret_path: str | None = None,
                     settings: LoadSettings = DEFAULT) -> DataFrame:
    """Answers without identities; the pseudonyms' secret is created at ``secret_path`` (or in the shared folder) once."""
    t = TableFolder(spark, folder)
    secret_path = secret_path or f"{scratch_root(spark)}/research-secret"
    research.create_secret(spark, secret_path)
    return research.research_extract(t.fact_response, t.dim_question, t.dim_survey, t.dim_respondent, secret_path, settings)


# ---- identities, keys and inference ------------------------------------------------------------

def respondent_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Participant ids that belong to one person, linked by student number or e-mail."""
    return identity.respondent_identity_groups(TableFolder(spark, folder).pulse_responses)


def surrogate_keys(spark: SparkSession, folder: str, settings: LoadSettings = DEFAULT) -> DataFrame:
    """Stable content keys of the new survey rows and the new question rows after them."""
    t = TableFolder(spark, folder)
    return identity.surrogate_keys(staging_of(spark, folder), t.dim_survey, t.dim_response_item,
                                   t.dim_question, settings)


def infer_response_type(spark: SparkSession, folder: str,
                        settings: LoadSettings = DEFAULT) -> DataFrame:
    """A guessed scale type for each new answer label, from the known typed items."""
    t = TableFolder(spark, folder)
    return inference.infer_response_types(staging_of(spark, folder), t.dim_response_item,
                                          settings)


def predict_needs_assistance(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of recent submissions by how likely the respondent asks for help."""
    return inference.predict_needs_assistance(TableFolder(spark, folder).pulse_responses)


def common_question_keys(spark: SparkSession, folder: str) -> DataFrame:
    """A key linking the rows of one question asked in several survey windows."""
    return identity.common_question_keys(TableFolder(spark, folder).dim_question)


def stale_respondent_attributes(spark: SparkSession, folder: str,
                                settings: LoadSettings = DEFAULT) -> DataFrame:
    """Respondent rows whose frozen demographics or school differ from the roster now."""
    t = TableFolder(spark, folder)
    return identity.stale_respondent_attributes(t.dim_respondent, t.students, t.schools,
                                                settings)
