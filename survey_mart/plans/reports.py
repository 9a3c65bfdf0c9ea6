"""Reports over the loaded model and the landed feed.

Headline figures (favourable share per question, subgroup and window), answer
distributions, participation and follow-up lists. Fact-level reports
pre-aggregate facts before joining the respondent dimension, so the one join that
shuffles carries one row per respondent and survey, not one per answer. Answer
items are collapsed to one row per (scale type, folded label) before joining,
so an item lookup can never multiply facts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survey_mart.functions.calendar import wall_clock
from survey_mart.functions.conversions import (
    fold,
    id_to_text,
    text_to_long,
    text_to_timestamp,
    true_text,
)
from survey_mart.operators.lookups import broadcast_if_small, place_students
from survey_mart.plans.feed import choice_total
from survey_mart.settings import LoadSettings

# The demographic attributes of a respondent row that subgroup reports break down by.
SUBGROUP_ATTRIBUTES = ["grade", "gender", "race", "frl", "ell", "sped"]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def item_summary(dim_response_item: DataFrame, settings: LoadSettings) -> DataFrame:
    """One row per (scale type, folded label): favourable if any item is, score = least value."""
    summary = dim_response_item.groupBy(
        F.col("response_type").alias("_i_type"), fold("response_orig").alias("_i_label")
    ).agg(
        F.max(F.col("sentiment") == 1).alias("_i_favorable"),
        F.min("value").alias("_i_score"),
    )
    return broadcast_if_small(summary, settings.broadcast_max_rows)


def rated_facts(fact_response: DataFrame, dim_question: DataFrame,
                dim_response_item: DataFrame, settings: LoadSettings) -> DataFrame:
    """Facts with their question row and whether their label has an item on its scale.

    Adds ``survey_key``, ``question``, ``domain``, ``response_type``, ``rated``,
    ``favorable`` and ``score``. Facts without a question row are dropped.
    """
    questions = broadcast_if_small(
        dim_question.select(
            F.col("question_key").alias("_q_key"), "survey_key", "question", "domain",
            "response_type",
        ),
        settings.broadcast_max_rows,
    )
    facts = fact_response.join(questions, fact_response["question_key"] == questions["_q_key"])
    items = item_summary(dim_response_item, settings)
    facts = facts.join(
        items,
        (facts["response_type"] == items["_i_type"])
        & (fold(facts["response_orig"]) == items["_i_label"]),
        "left",
    )
    return facts.select(
        "respondent_key", "question_key", "response_orig", "survey_key", "question", "domain",
        "response_type",
        F.col("_i_label").isNotNull().alias("rated"),
        F.coalesce(F.col("_i_favorable"), F.lit(False)).alias("favorable"),
        F.col("_i_score").alias("score"),
    )


def favorable_rate_by_question(fact_response: DataFrame, dim_question: DataFrame,
                               dim_response_item: DataFrame,
                               settings: LoadSettings) -> DataFrame:
    """Share of favourable answers per loaded question."""
    facts = rated_facts(fact_response, dim_question, dim_response_item, settings)
    out = facts.groupBy("question_key", "survey_key", "question").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("rated"), 1)).alias("rated"),
        F.count(F.when(F.col("rated") & F.col("favorable"), 1)).alias("favorable"),
    )
    return out.withColumn("rate", _ratio(F.col("favorable"), F.col("rated")))


def response_distribution(fact_response: DataFrame, dim_question: DataFrame,
                          settings: LoadSettings) -> DataFrame:
    """Count of each answer label per loaded question, with its share of the question's answers."""
    questions = broadcast_if_small(
        dim_question.select(F.col("question_key").alias("_q_key"), "survey_key", "question"),
        settings.broadcast_max_rows,
    )
    facts = fact_response.join(questions, fact_response["question_key"] == questions["_q_key"])
    counts = facts.groupBy("question_key", "survey_key", "question", "response_orig").agg(
        F.count(F.lit(1)).alias("answers")
    )
    total = F.sum("answers").over(Window.partitionBy("question_key"))
    return counts.withColumn("share", F.col("answers") / total).select(
        "question_key", "survey_key", "question", "response_orig", "answers", "share"
    )


def participation_by_window(landed: DataFrame) -> DataFrame:
    """Submissions, participants and empty submissions per survey window of the landed feed."""
    empty = F.col("responses").isNull() | (F.size("responses") == 0)
    responded = text_to_timestamp("responded_at")
    return landed.groupBy(text_to_long("pulse_window_id").alias("pulse_window_id")).agg(
        F.min("pulse_name").alias("pulse_name"),
        F.countDistinct("id").alias("submissions"),
        F.countDistinct("participant_id").alias("participants"),
        F.countDistinct(F.when(empty, F.col("id"))).alias("empty"),
        F.min(responded).alias("first_response"),
        F.max(responded).alias("last_response"),
    )


def participation_rate_by_school(dim_respondent: DataFrame, students: DataFrame,
                                 schools: DataFrame, settings: LoadSettings) -> DataFrame:
    """Respondents per loaded survey and school against the students placed in that school."""
    respondents = dim_respondent.where(F.col("school_id").isNotNull()).groupBy(
        "survey_key", "school_id"
    ).agg(F.countDistinct("respondent_key").alias("respondents"))
    enrolled = place_students(students, schools, settings, how="inner").groupBy(
        F.col("school_id").alias("_e_school")
    ).agg(F.countDistinct("student_id").alias("enrolled"))
    out = respondents.join(
        broadcast_if_small(enrolled, settings.broadcast_max_rows),
        respondents["school_id"] == enrolled["_e_school"], "left",
    )
    enrolled_n = F.coalesce(F.col("enrolled"), F.lit(0)).cast("bigint")
    return out.select(
        "survey_key", F.col("school_id").cast("int").alias("school_id"), "respondents",
        enrolled_n.alias("enrolled"), _ratio(F.col("respondents"), enrolled_n).alias("rate"),
    )


def favorable_rate_by_subgroup(fact_response: DataFrame, dim_question: DataFrame,
                               dim_response_item: DataFrame, dim_respondent: DataFrame,
                               settings: LoadSettings) -> DataFrame:
    """Favourable share per survey and demographic subgroup, one row per attribute value.

    Facts are first summed per (respondent, survey), then joined to the respondent
    dimension (every matching respondent row counts), then unpivoted.
    """
    facts = rated_facts(fact_response, dim_question, dim_response_item, settings)
    per_respondent = facts.groupBy("respondent_key", "survey_key").agg(
        F.count(F.when(F.col("rated"), 1)).alias("_rated"),
        F.count(F.when(F.col("rated") & F.col("favorable"), 1)).alias("_favorable"),
    )
    people = dim_respondent.select(
        F.col("respondent_key").alias("_r_key"), F.col("survey_key").alias("_r_survey"),
        *SUBGROUP_ATTRIBUTES,
    )
    joined = per_respondent.join(
        people,
        (per_respondent["respondent_key"] == people["_r_key"])
        & (per_respondent["survey_key"] == people["_r_survey"]),
    )
    cells = joined.groupBy("survey_key", *SUBGROUP_ATTRIBUTES).agg(
        F.sum("_rated").alias("_rated"), F.sum("_favorable").alias("_favorable")
    )
    long = cells.unpivot(
        ["survey_key", "_rated", "_favorable"], SUBGROUP_ATTRIBUTES, "attribute", "value"
    )
    out = long.groupBy("survey_key", "attribute", "value").agg(
        F.sum("_rated").cast("bigint").alias("rated"),
        F.sum("_favorable").cast("bigint").alias("favorable"),
    )
    return out.withColumn("rate", _ratio(F.col("favorable"), F.col("rated")))


def domain_scores(fact_response: DataFrame, dim_question: DataFrame,
                  dim_response_item: DataFrame, settings: LoadSettings) -> DataFrame:
    """Mean scale value per survey and question domain; a fact scores its item's least value."""
    facts = rated_facts(fact_response, dim_question, dim_response_item, settings).where(
        F.col("score").isNotNull()
    )
    return facts.groupBy("survey_key", "domain").agg(
        F.avg("score").alias("mean_value"),
        F.count(F.lit(1)).alias("scored"),
        F.countDistinct("respondent_key").alias("respondents"),
    )


def favorable_trend_by_question(fact_response: DataFrame, dim_question: DataFrame,
                                dim_response_item: DataFrame, dim_survey: DataFrame,
                                settings: LoadSettings) -> DataFrame:
    """Favourable share of each question across successive windows of the same survey.

    A series is one survey name and question text (both folded); its points are
    ordered by window end, then survey key, then question key.
    """
    rates = favorable_rate_by_question(fact_response, dim_question, dim_response_item,
                                       settings).where(F.col("rated") > 0)
    surveys = broadcast_if_small(
        dim_survey.select(F.col("survey_key").alias("_s_key"), "name", "window_end"),
        settings.broadcast_max_rows,
    )
    pts = rates.join(surveys, rates["survey_key"] == surveys["_s_key"], "left")
    series = Window.partitionBy(fold("name"), fold("question"))
    ordered = series.orderBy(
        F.asc_nulls_last("window_end"), F.asc_nulls_last("survey_key"), "question_key"
    )
    prev = F.lag("rate").over(ordered)
    return pts.select(
        "question_key",
        F.min("name").over(series).alias("name"),
        F.min("question").over(series).alias("question"),
        "window_end",
        "rate",
        prev.alias("previous_rate"),
        (F.col("rate") - prev).alias("change"),
    )


def needs_assistance_followup(landed: DataFrame, students: DataFrame, schools: DataFrame,
                              as_of: datetime, settings: LoadSettings,
                              days: int = 14) -> DataFrame:
    """Participants who asked for help in the ``days`` before ``as_of``, latest request first.

    The latest request is found with aggregates (latest time, then least id among
    requests at that time), which combine map-side, so a participant with very
    many requests never gathers them in one task.
    """
    responded = text_to_timestamp("responded_at")
    start = wall_clock(as_of - timedelta(days=days))
    end = wall_clock(as_of)
    asks = landed.where(true_text("needs_assistance")).select(
        "participant_id", "id", responded.alias("ts"), text_to_long("display_id").alias("num")
    ).where((F.col("ts") >= start) & (F.col("ts") < end))
    per = asks.groupBy(F.col("participant_id").alias("_who")).agg(
        F.max("ts").alias("last_request"), F.countDistinct("id").alias("requests"))
    at_last = asks.join(
        per, asks["participant_id"].eqNullSafe(per["_who"]) & (asks["ts"] == per["last_request"])
    ).groupBy("_who", "last_request", "requests").agg(
        F.min(F.struct(F.col("id").isNull(), "id", F.col("num").isNull(), "num")).alias("_p"))
    schools_of = place_students(students, schools, settings, how="inner").where(
        ~F.col("excluded")
    ).groupBy(F.col("student_id").alias("_s_id")).agg(F.min("school_name").alias("school_name"))
    chosen = at_last.select(F.col("_who").alias("participant_id"), "last_request", "requests",
                            F.col("_p.id").alias("id"), F.col("_p.num").alias("display_id"))
    out = chosen.join(schools_of, id_to_text(chosen["display_id"]) == schools_of["_s_id"], "left")
    return out.select(
        "participant_id", "last_request", "id", F.col("requests").cast("bigint"),
        "display_id", "school_name",
    ).orderBy(F.desc("last_request"), "participant_id")


# Non-blank text holds at least one character other than ASCII white space.
NON_BLANK = "[^ \\t\\n\\r\\f\\x0B]"


def comments_export(landed: DataFrame) -> DataFrame:
    """Free-text comments with their question; the respondent is named only if they agreed.

    Answers without choices count. Landed copies of one submission give one row:
    the copy fetched last (then the latest page, then the least comment, stem and
    participant). The pick is two aggregates and a join, which combine map-side,
    so a submission landed very many times never gathers its copies in one task.
    """
    answers = landed.select(
        "id", "pulse_window_id", "participant_id", "responded_at", "fetched_at", "page_no",
        F.explode("responses").alias("a"),
    ).where(F.col("a.comment").rlike(NON_BLANK))
    rows = answers.select(
        "id",
        text_to_long("a.question_id").alias("question_id"),
        text_to_long("pulse_window_id").alias("pulse_window_id"),
        F.col("a.stem").alias("stem"),
        F.col("a.comment").alias("comment"),
        F.when(true_text("a.comment_share_name"), F.col("participant_id")).alias("participant_id"),
        text_to_timestamp("responded_at").alias("responded_at"),
        (-F.unix_micros("fetched_at")).alias("_fetched"),
        (-F.col("page_no").cast("long")).alias("_page"),
    )
    # The newest copy comes first, then the least comment: one pick that combines map-side.
    picked = rows.groupBy("id", "question_id").agg(F.min(F.struct(
        F.col("_fetched").isNull(), "_fetched", F.col("_page").isNull(), "_page",
        F.col("comment").isNull(), "comment", F.col("stem").isNull(), "stem",
        F.col("participant_id").isNull(), "participant_id", "pulse_window_id", "responded_at",
    )).alias("_p"))
    return picked.select(
        "id", "question_id", F.col("_p.pulse_window_id").alias("pulse_window_id"),
        F.col("_p.stem").alias("stem"), F.col("_p.comment").alias("comment"),
        F.col("_p.participant_id").alias("participant_id"),
        F.col("_p.responded_at").alias("responded_at"),
    )


def multi_select_counts(staging: DataFrame, tasks: int) -> DataFrame:
    """How often each option of a select-all question is chosen, as a share of its answers.

    An answer is a distinct (submission id, question id); a question is select-all
    when some answer to it holds two or more distinct choices, spellings of one label not counted.
    Nearly every answer is a group of its own, so groups are formed in ``tasks`` parts, each with
    all rows of its submissions.
    """
    question = F.col("responses_question_id")
    rows = staging.where(question.isNotNull()).select(question, "id", "choice").repartition(tasks, "id")
    chosen = rows.groupBy(question, "id", fold("choice").alias("label")).agg(
        F.min("choice").alias("option"))
    answers = chosen.groupBy(question, "id").agg(
        F.count("label").alias("_n"), F.collect_list(F.struct(F.lit(False).alias("whole"), "label", "option")).alias("_options"))
    # Each answer counts for its options and once for the question as a whole.
    whole = F.struct(F.lit(True).alias("whole"), F.lit(None).cast("string").alias("label"),
                     F.lit(None).cast("string").alias("option"))
    counted = answers.select(question, "id", "_n", F.inline(F.array_append("_options", whole))).groupBy(
        question, "whole", "label").agg(
        F.min("option").alias("option"), F.count("id").alias("answers"), F.count(F.lit(1)).alias("_all"),
        F.max("_n").alias("_most"))
    options = counted.groupBy(question).agg(
        F.max(F.when(F.col("whole"), F.col("_all"))).alias("_answers"), F.max("_most").alias("_most"),
        F.collect_list(F.when(~F.col("whole"), F.struct("label", "option", "answers"))).alias("_options"),
    ).where(F.col("_most") >= 2)
    return options.select(question.alias("question_id"), "_answers", F.inline("_options")).select(
        "question_id", "label", "option", "answers", (F.col("answers") / F.col("_answers")).alias("share"))


def skip_rate_by_question(landed: DataFrame) -> DataFrame:
    """Share of skipped answers per window and question over every landed answer element."""
    answers = landed.select("pulse_window_id", F.explode("responses").alias("a"))
    out = answers.groupBy(
        text_to_long("pulse_window_id").alias("pulse_window_id"),
        text_to_long("a.question_id").alias("question_id"),
    ).agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(true_text("a.skipped"), 1)).alias("skipped"),
    )
    return out.withColumn("rate", F.col("skipped") / F.col("answers"))


def approx_distinct_respondents(landed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct participants per survey window (HyperLogLog++, mergeable partials)."""
    return landed.groupBy(text_to_long("pulse_window_id").alias("pulse_window_id")).agg(
        F.approx_count_distinct("participant_id", relative_error).cast("double").alias(
            "approx_participants")
    )


def approx_value_quantiles(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the chosen scale number per question."""
    values = staging.where(F.col("number").isNotNull())
    q = F.percentile_approx("number", [0.5, 0.9], accuracy)
    return values.groupBy(F.col("responses_question_id").alias("question_id")).agg(
        F.count(F.lit(1)).alias("answers"), q.alias("_q")
    ).select("question_id", "answers", F.col("_q")[0].alias("median"),
             F.col("_q")[1].alias("p90"))


def sample_submissions(landed: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Every landed copy of a reproducible Bernoulli sample of submission ids.

    Whether an id is kept depends only on the id and the seed (a 64-bit hash), so
    each window is sampled at the same rate independently, with no shuffle, and
    the same seed always gives the same sample. Rows keep their nested answers.
    """
    scale = 1_000_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(scale))
    return landed.where(draw < F.lit(int(round(fraction * scale))))


def page_row_counts(landed: DataFrame) -> DataFrame:
    """Landed submissions, staging rows and empty submissions per landing run and page."""
    empty = F.col("responses").isNull() | (F.size("responses") == 0)
    return landed.groupBy("fetched_at", "page_no").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.sum(choice_total(F.col("responses"))).cast("bigint").alias("staging_rows"),
        F.count(F.when(empty, 1)).alias("empty_submissions"),
    )
