"""Whole runs of the job: model load, weekly incremental run, full reload, purge, replay.

A model load runs its five steps in dependency order (surveys, respondents,
response items, questions, facts); every step re-reads the tables the earlier
steps appended to, so respondents and questions see this load's new surveys and
questions see its new items. Time is always an explicit ``as_of``, never the
clock, so a run can be reproduced.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_mart.functions.calendar import lookback_cutoff, wall_clock
from survey_mart.operators.flatten import flatten_submissions
from survey_mart.plans import model
from survey_mart.plans.feed import validate_submissions
from survey_mart.plans.replay import replay_model
from survey_mart.plans.store import TableStore, fixed
from survey_mart.schemas import MODEL_LOAD_ORDER, SUBMISSION_FIELDS
from survey_mart.settings import LoadSettings
from survey_mart.sources.feed_pages import land_pages
from survey_mart.sources.landed import responded_on_or_after


def load_model(store: TableStore, staging: DataFrame, students: DataFrame, schools: DataFrame,
               settings: LoadSettings, as_of: datetime | None, load_id: str | None = None,
               steps: list[str] | None = None) -> dict[str, int]:
    """Append this staging's new model rows, step by step; returns rows written per table.

    All tables change at once, when the last step is done. With a ``load_id`` every
    table's rows are written under that id, and each step compares against the table
    without that load's earlier rows: loading the same id again replaces them.
    """
    own = {"excluding_load": load_id} if load_id is not None else {}

    def rows_of(step: str) -> DataFrame:
        if step == "dim_survey":
            return model.new_surveys(staging, store.read("dim_survey", **own), settings)
        if step == "dim_respondent":
            return model.new_respondents(staging, store.read("dim_survey"), students, schools,
                                         store.read("dim_respondent", **own), settings)
        if step == "dim_response_item":
            return model.new_response_items(staging, store.read("dim_response_item", **own),
                                            settings)
        if step == "dim_question":
            return model.new_questions(staging, store.read("dim_survey"),
                                       store.read("dim_response_item"),
                                       store.read("dim_question", **own), settings)
        if step == "fact_response":
            return model.fact_rows(staging, store.read("dim_survey"), store.read("dim_question"),
                                   store.read("dim_respondent"), settings, as_of)
        raise ValueError(f"unknown model step {step!r}")

    with store.together():
        return {step: store.step(step, lambda: store.write_rows(step, rows_of(step), load_id))
                for step in steps or MODEL_LOAD_ORDER}


def write_staging(store: TableStore, rows: DataFrame, keep_if_empty: bool = False) -> int:
    """Replace staging with ``rows`` (kept as they are when ``keep_if_empty`` and empty).

    Staging is written in the order the feed landed, which follows response time,
    so the fact step's window-end cutoff, pushed into the Parquet scan, can skip
    row groups of old windows without a sort being paid for on every write.
    """
    return store.replace("staging", rows, keep_if_empty=keep_if_empty)


def stage_feed(store: TableStore, fed: DataFrame, quarantine: bool = False,
               load_id: str | None = None) -> tuple[int, int]:
    """Flatten fed submissions into staging; returns (staging rows, quarantined submissions).

    With ``quarantine`` every submission carrying a value the load cannot convert is
    added whole, with its list of failures, to the store's ``quarantine`` table (in
    place of what the same ``load_id`` held back before), and only clean submissions
    reach staging. An empty result keeps staging.
    """
    held_n = 0
    with store.together():
        if quarantine:
            checked = fixed(validate_submissions(fed))
            held_n = store.write_rows("quarantine", checked.where(F.size("failures") > 0), load_id)
            fed = checked.where(F.size("failures") == 0).drop("failures")
        return write_staging(store, flatten_submissions(fed), keep_if_empty=True), held_n


def next_cursor(staging: DataFrame):
    """The next fetch date of a staging table (None when it holds no response time)."""
    return model.latest_response(staging).first()["next_after"]


def incremental_run(store: TableStore, pages: DataFrame, students: DataFrame, schools: DataFrame,
                    settings: LoadSettings, as_of: datetime,
                    load_id: str | None = None, quarantine: bool = False) -> dict[str, int]:
    """The weekly default run: cursor, newer fed submissions, replace staging, load the model.

    Staging and the model change at once, at the end; a feed with nothing new leaves them
    as they are. The run notes its start cursor and its parameters before it writes
    anything. If an earlier run stopped, the next start finishes that one first, from the
    cursor and with the ``as_of`` it began with, and does not repeat its finished steps; so no week's
    answers are lost or loaded twice. ``quarantine`` holds back submissions with
    unconvertible values (see ``stage_feed``). A run with a load id is also recorded in the
    ``loads`` table (see ``load_audit``).
    """
    wanted = {"as_of": as_of.isoformat(), "load_id": load_id, "quarantine": quarantine}
    stopped = store.unfinished()
    if stopped and {**stopped, **wanted} != stopped:
        _weekly_run(store, pages, students, schools, settings, stopped)
        stopped = None
    if not stopped:
        cursor = next_cursor(store.read("staging")) if store.exists("staging") else None
        stopped = {**wanted, "started_from": cursor and cursor.isoformat()}
    return _weekly_run(store, pages, students, schools, settings, stopped)


def _weekly_run(store: TableStore, pages: DataFrame, students: DataFrame, schools: DataFrame,
                settings: LoadSettings, run: dict) -> dict[str, int]:
    """Do or finish the weekly run with these parameters; returns the rows written per table."""
    as_of, load_id = datetime.fromisoformat(run["as_of"]), run["load_id"]
    cursor = run["started_from"] and date.fromisoformat(run["started_from"])
    with store.together(run):
        fed = responded_on_or_after(land_pages(pages), cursor)
        n = store.step("staging", lambda: stage_feed(store, fed, run["quarantine"], load_id)[0])
        counts = {name: 0 for name in MODEL_LOAD_ORDER}
        if n:
            counts = load_model(store, store.read("staging"), students, schools, settings, as_of, load_id)
        if load_id is not None:
            # Staging keeps no load id, as each run replaces it, so its count is recorded here.
            store.step("loads", lambda: store.write_rows("loads", store.spark.range(1).select(
                utc_instant(as_of).alias("fetched_at"), F.lit(cursor).cast("date").alias("started_from"),
                F.lit(n).cast("bigint").alias("staging_rows")), load_id))
    return {"staging": n, **counts}


def load_audit(store: TableStore) -> DataFrame:
    """Per recorded load and table: the start cursor and the rows stored under that load."""
    loads = store.read_plain("loads")
    stored = [store.read(name, with_load_id=True).where("load_id is not null").groupBy("load_id")
              .agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
              for name in MODEL_LOAD_ORDER]
    stored.append(loads.select("load_id", F.col("staging_rows").alias("n"), F.lit("staging").alias("table_name")))
    rows = reduce(DataFrame.unionByName, stored)
    tables = F.explode(F.array(*[F.lit(name) for name in ["staging", *MODEL_LOAD_ORDER]]))
    return loads.withColumn("table_name", tables).join(rows, ["load_id", "table_name"], "left").select(
        "load_id", "fetched_at", "table_name", "started_from", F.coalesce("n", F.lit(0)).alias("rows_written"))


def version_counts(store: TableStore) -> DataFrame:
    """Rows of staging and the model tables in every version that can be read, and the run that published it."""
    counts = [store.read(name, version=version).agg(F.count(F.lit(1)).alias("total_rows")).select(
        F.lit(version).alias("version"),
        (utc_instant(datetime.fromisoformat(run["as_of"])) if run else F.lit(None).cast("timestamp")).alias("fetched_at"),
        F.lit(name).alias("table_name"), "total_rows")
        for version, run in store.versions().items() for name in ["staging", *MODEL_LOAD_ORDER]]
    return reduce(DataFrame.unionByName, counts)


def full_reload(store: TableStore, landed: DataFrame, pages: DataFrame, students: DataFrame,
                schools: DataFrame, settings: LoadSettings, as_of: datetime,
                load_id: str | None = None) -> dict[str, int]:
    """Full reload: all landed and fed submissions, no cursor; staging rebuilt, model appended.

    The model is never truncated: dimensions gain only missing keys and facts still
    load only for recent windows. With nothing to read, staging and the model stay as they are.
    """
    cols = SUBMISSION_FIELDS + ["responses"]
    subs = landed.select(*cols).unionByName(land_pages(pages).select(*cols))
    with store.together():
        n = write_staging(store, flatten_submissions(subs), keep_if_empty=True)
        if not n:
            return {"staging": 0, **{name: 0 for name in MODEL_LOAD_ORDER}}
        counts = load_model(store, store.read("staging"), students, schools, settings, as_of, load_id)
    return {"staging": n, **counts}


def purge_recent(store: TableStore, settings: LoadSettings, as_of: datetime) -> dict[str, int]:
    """Remove the last look-back's surveys with their questions, respondents and facts.

    All four tables are rewritten without the purged rows and change at once, so a purge
    that stops has changed nothing; response items and rows of other systems are untouched.
    """
    cutoff = wall_clock(lookback_cutoff(as_of, settings.lookback))
    surveys = store.read("dim_survey", with_load_id=True)
    recent = (
        (F.col("system") == settings.system)
        & (F.col("category") == settings.category)
        & (F.col("window_end") > cutoff)
    )
    purged = fixed(surveys.where(recent).select(F.col("survey_key").alias("_p_key")).distinct())
    questions = store.read("dim_question", with_load_id=True)
    gone_questions = fixed(
        questions.join(purged, questions["survey_key"] == purged["_p_key"], "left_semi")
        .select(F.col("question_key").alias("_g_key")).distinct()
    )
    respondents = store.read("dim_respondent", with_load_id=True)
    facts = store.read("fact_response", with_load_id=True)
    before = {t: store.read(t).count() for t in
              ["dim_survey", "dim_question", "dim_respondent", "fact_response"]}
    with store.together():
        after = {
            "dim_survey": store.replace(
                "dim_survey", surveys.where(~F.coalesce(recent, F.lit(False)))),
            "dim_question": store.replace("dim_question", questions.join(
                purged, questions["survey_key"] == purged["_p_key"], "left_anti")),
            "dim_respondent": store.replace("dim_respondent", respondents.join(
                purged, respondents["survey_key"] == purged["_p_key"], "left_anti")),
            "fact_response": store.replace("fact_response", facts.join(
                gone_questions, facts["question_key"] == gone_questions["_g_key"], "left_anti")),
        }
    return {t: before[t] - after[t] for t in before}


def utc_instant(moment: datetime):
    """A TIMESTAMP literal for a wall-clock UTC time, whatever the session time zone."""
    aware = moment.replace(tzinfo=timezone.utc)
    micros = int(aware.timestamp()) * 1_000_000 + aware.microsecond
    return F.timestamp_micros(F.lit(micros))


def landing_runs(landed: DataFrame) -> list[datetime]:
    """Distinct landing times of the landed feed, ascending, as UTC wall-clock times.

    One value per weekly run, so the list is bounded by the calendar, not the data.
    """
    micros = landed.select(F.unix_micros("fetched_at").alias("m")).distinct().orderBy("m")
    epoch = datetime(1970, 1, 1)
    return [epoch + timedelta(microseconds=r["m"]) for r in micros.collect()
            if r["m"] is not None]


def landed_in_run(landed: DataFrame, run: datetime) -> DataFrame:
    return landed.where(F.col("fetched_at") == utc_instant(run))


def purge_and_reload(store: TableStore, landed: DataFrame, students: DataFrame,
                     schools: DataFrame, settings: LoadSettings,
                     as_of: datetime) -> dict[str, int]:
    """Rerun one weekly run cleanly: purge its week, then load that run's staging again."""
    with store.together():
        purge_recent(store, settings, as_of)
        write_staging(store, flatten_submissions(landed_in_run(landed, as_of)))
        load_model(store, store.read("staging"), students, schools, settings, as_of)
    return store.counts()


def weekly_replay_run_by_run(store: TableStore, landed: DataFrame, students: DataFrame,
                             schools: DataFrame, settings: LoadSettings) -> dict[str, int]:
    """Replay every landed weekly run in order, each loading its own staging at its own time.

    One model load per run: simple, but its Spark jobs grow with the number of
    runs; ``weekly_replay`` gives the same tables in one pass.
    """
    for run in landing_runs(landed):
        staging = flatten_submissions(landed_in_run(landed, run))
        if write_staging(store, staging, keep_if_empty=True) == 0:
            continue
        load_model(store, store.read("staging"), students, schools, settings, run)
    return store.counts()



def weekly_replay(store: TableStore, landed: DataFrame, students: DataFrame, schools: DataFrame,
                  settings: LoadSettings) -> dict[str, int]:
    """Rebuild the model as if every landed weekly run had loaded in order, in one pass.

    The store's model tables are the state before the first run; each is replaced
    by its replayed contents.
    """
    given = {name: store.read(name) for name in MODEL_LOAD_ORDER}
    tables = replay_model(landed, given, students, schools, settings)
    # Every table is computed from the given ones before any of them is replaced.
    done = {name: fixed(tables[name]) for name in MODEL_LOAD_ORDER}
    with store.together():
        return {name: store.replace(name, done[name]) for name in MODEL_LOAD_ORDER}
