"""Replay every landed weekly run in one pass instead of one model load per run.

Dimensions are insert-only and keyed, so a run appends a candidate row exactly
when its key is new: the row is appended in the first run where its key occurs
(unless the given tables hold it already), and rows whose key is NULL are
appended again by every run they occur in. A survey lookup made by run k gives
the same keys as a lookup against the final survey table: a survey can only be
added in the first run showing its end date, and that run comes no later than
any run that looks it up. Facts of run k join the dimension rows whose first
run is k or earlier. Every run is thus one column (``_run``) of a few
aggregations and joins, and the whole history replays with a fixed number of
Spark jobs, however many weeks it spans. ``runs.weekly_replay`` is the
run-by-run equivalent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_mart.functions.conversions import fold
from survey_mart.operators.flatten import flatten_submissions
from survey_mart.operators.lookups import attach_survey_key, broadcast_if_small
from survey_mart.plans import model
from survey_mart.settings import LoadSettings

RUN = "_run"
GIVEN_RUN = -1


def _run_of(landed: DataFrame) -> DataFrame:
    """Landed rows with ``_run`` (epoch microseconds of the landing) and the run's as-of time."""
    return landed.withColumn(RUN, F.unix_micros("fetched_at")).withColumn(
        "_as_of",
        F.expr("timestampadd(MICROSECOND, unix_micros(fetched_at), "
               "TIMESTAMP_NTZ'1970-01-01 00:00:00')"),
    )


def _first_run_rows(cands: DataFrame, key: list[str], given_keys: DataFrame | None) -> DataFrame:
    """Candidate rows appended by the replay: NULL keys every run, others in their first run."""
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    keyed = cands.where(~null_key)
    first = keyed.groupBy(*key).agg(F.min(RUN).alias("_first"))
    if given_keys is not None:
        first = first.join(given_keys, key, "left_anti")
    kept = keyed.join(first, key).where(F.col(RUN) == F.col("_first")).drop("_first")
    return kept.unionByName(cands.where(null_key))


def replay_model(landed: DataFrame, given: dict[str, DataFrame], students: DataFrame,
                 schools: DataFrame, settings: LoadSettings) -> dict[str, DataFrame]:
    """The five model tables after every landing run of ``landed`` loads in order.

    ``given`` holds the model tables before the first run. The candidate rows come
    from the same builders as a single model load, with the run carried along.
    """
    run = [RUN]
    staging = flatten_submissions(_run_of(landed), extra=[RUN, "_as_of"])
    staging = staging.where(F.col(RUN).isNotNull())

    # Surveys: windows that this system has not loaded yet, known as in a single load.
    window = ["window_end", "_name"] if settings.survey_known_by_name else ["window_end"]
    known = given["dim_survey"].where(F.col("system") == settings.system).select(
        "window_end", fold("name").alias("_name")).select(*window).distinct()
    windows = _first_run_rows(model.survey_candidates(staging, carry=run), window, known)
    surveys = model.survey_rows(windows, settings, carry=run).checkpoint(eager=True)
    all_surveys = given["dim_survey"].unionByName(surveys.select(*model.DIM_SURVEY_COLUMNS))

    # Respondents: new (participant, survey) pairs of placed students.
    people = model.respondent_rows(
        model.respondent_keys(staging, all_surveys, settings, carry=run), students, schools,
        settings, carry=run)
    given_pairs = given["dim_respondent"].select("respondent_key", "survey_key").distinct()
    respondents = _first_run_rows(people, ["respondent_key", "survey_key"], given_pairs)
    respondents = respondents.checkpoint(eager=True)

    # Response items: labels never seen before.
    given_labels = given["dim_response_item"].select(
        fold("response_orig").alias("_label")).distinct()
    items = model.item_rows(
        _first_run_rows(model.item_candidates(staging, carry=run), ["_label"], given_labels),
        carry=run)

    # Questions: typed by the given items (items added by a run have no type).
    asked = model.question_groups(
        model.question_rows(staging, all_surveys, given["dim_response_item"], settings,
                            carry=run), carry=run)
    given_questions = given["dim_question"].select(
        "survey_key", fold("question").alias("_stem")).distinct()
    questions = model.question_dim_rows(
        _first_run_rows(asked, ["survey_key", "_stem"], given_questions), settings, carry=run)
    questions = questions.checkpoint(eager=True)

    # Facts: each run's recent choices against the dimension rows present at that run.
    rows = staging.select(RUN, "_as_of", "pulse_name", "pulse_window_end_date", "responses_stem",
                          "participant_id", "choice")
    if settings.lookback is not None:
        rows = rows.where(F.col("pulse_window_end_date")
                          > F.col("_as_of") - F.make_dt_interval(
                              secs=F.lit(settings.lookback.total_seconds())))
    rows = attach_survey_key(rows, all_surveys, settings, how="inner")
    q_all = given["dim_question"].select("question_key", "survey_key", "question").withColumn(
        "_added", F.lit(GIVEN_RUN).cast("bigint")).unionByName(
        questions.select("question_key", "survey_key", "question",
                         F.col(RUN).alias("_added")))
    q_all = broadcast_if_small(
        q_all.select("question_key", F.col("survey_key").alias("_q_survey"),
                     fold("question").alias("_q_text"), F.col("_added").alias("_q_added")),
        settings.broadcast_max_rows)
    rows = rows.join(q_all, (fold(rows["responses_stem"]) == q_all["_q_text"])
                     & (rows["survey_key"] == q_all["_q_survey"])
                     & (q_all["_q_added"] <= rows[RUN]))
    r_all = given["dim_respondent"].select("respondent_key", "survey_key").withColumn(
        "_added", F.lit(GIVEN_RUN).cast("bigint")).unionByName(
        respondents.select("respondent_key", "survey_key", F.col(RUN).alias("_added")))
    r_all = r_all.select("respondent_key", F.col("survey_key").alias("_r_survey"),
                         F.col("_added").alias("_r_added"))
    rows = rows.join(r_all, (rows["participant_id"] == r_all["respondent_key"])
                     & (rows["survey_key"] == r_all["_r_survey"])
                     & (r_all["_r_added"] <= rows[RUN]))
    facts = rows.select("respondent_key", "question_key", F.col("choice").alias("response_orig"))

    return {
        "dim_survey": all_surveys,
        "dim_respondent": given["dim_respondent"].unionByName(respondents.drop(RUN)),
        "dim_response_item": given["dim_response_item"].unionByName(items.drop(RUN)),
        "dim_question": given["dim_question"].unionByName(
            questions.select(*model.DIM_QUESTION_COLUMNS)),
        "fact_response": given["fact_response"].unionByName(facts),
    }
