"""Learned and inferred figures: scale types for new labels, and who will ask for help."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from survey_mart.functions.calendar import wall_clock
from survey_mart.functions.conversions import fold, text_to_long, text_to_timestamp, true_text
from survey_mart.operators.lookups import broadcast_if_small
from survey_mart.plans.model import new_response_items
from survey_mart.plans.store import scratch_root
from survey_mart.settings import LoadSettings
from survey_mart.sources.tables import grouping_tasks


def infer_response_types(staging: DataFrame, dim_response_item: DataFrame,
                         settings: LoadSettings) -> DataFrame:
    """A guessed scale type for every new answer label, with how it was guessed.

    ``co_occurrence``: typed labels chosen on the same questions vote, weighted by
    answers, for their type. ``scale_shape``: otherwise, a single-choice question
    whose scale has the same number of points and the same highest value as
    exactly one known type (reverse-scored types aside, as only overrides assign
    them) suggests that type. Options of select-all questions
    get no guess. ``confidence`` is the winning share of the evidence.
    """
    new = new_response_items(staging, dim_response_item, settings).select(
        "response_orig", "sentiment", "value", fold("response_orig").alias("_label"))
    typed = dim_response_item.where(F.col("response_type").isNotNull())
    known = broadcast_if_small(
        typed.select(fold("response_orig").alias("_k_label"), "response_type").distinct(),
        settings.broadcast_max_rows)
    answers = staging.where(F.col("choice").isNotNull()).select(
        "id", "responses_question_id", fold("choice").alias("_label"), "number")

    # Questions each new label is chosen on, and the typed labels chosen there.
    label_questions = answers.join(new.select("_label").distinct(), "_label").groupBy(
        "_label", "responses_question_id").agg(F.count(F.lit(1)).alias("_uses"))
    typed_on_question = answers.join(known, answers["_label"] == known["_k_label"]).groupBy(
        "responses_question_id", "response_type").agg(F.count(F.lit(1)).alias("_votes"))
    votes = label_questions.join(typed_on_question, "responses_question_id").groupBy(
        "_label", "response_type").agg(F.sum("_votes").alias("_votes"))
    best_vote = Window.partitionBy("_label").orderBy(F.desc("_votes"), "response_type")
    co = votes.withColumn("_total", F.sum("_votes").over(Window.partitionBy("_label"))).withColumn(
        "_rank", F.row_number().over(best_vote)).where("_rank = 1").select(
        "_label", F.col("response_type").alias("_co_type"),
        (F.col("_votes") / F.col("_total")).alias("_co_conf"))

    # Scale shape of each question: points, highest value, and whether it is select-all.
    per_answer = answers.groupBy("id", "responses_question_id").agg(
        F.countDistinct("_label").alias("_n"))
    shape = answers.groupBy("responses_question_id").agg(
        F.countDistinct("number").alias("_points"), F.max("number").alias("_top")).join(
        per_answer.groupBy("responses_question_id").agg(F.max("_n").alias("_most")),
        "responses_question_id")
    pattern = f"%{settings.rejected_type_pattern.lower()}%"
    type_shape = typed.where(~F.lower("response_type").like(pattern)).groupBy(
        "response_type").agg(F.countDistinct("value").alias("_points"),
                             F.max("value").alias("_top"))
    shaped = label_questions.join(shape, "responses_question_id").where(F.col("_most") <= 1)
    shaped = shaped.join(broadcast_if_small(type_shape, settings.broadcast_max_rows),
                         ["_points", "_top"])
    shape_vote = shaped.groupBy("_label").agg(
        F.countDistinct("response_type").alias("_types"),
        F.min("response_type").alias("_shape_type")).where(F.col("_types") == 1)

    uses = label_questions.groupBy("_label").agg(F.sum("_uses").alias("answers"))
    out = new.join(co, "_label", "left").join(shape_vote, "_label", "left").join(
        uses, "_label", "left")
    guess = F.coalesce("_co_type", "_shape_type")
    method = (F.when(F.col("_co_type").isNotNull(), "co_occurrence")
              .when(F.col("_shape_type").isNotNull(), "scale_shape").otherwise("none"))
    confidence = F.when(F.col("_co_type").isNotNull(), F.col("_co_conf")).when(
        F.col("_shape_type").isNotNull(), F.lit(1.0))
    return out.select(
        "response_orig", "sentiment", "value", guess.alias("response_type"),
        method.alias("method"), confidence.alias("confidence"),
        F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"))


def assistance_examples(landed: DataFrame) -> DataFrame:
    """One row per submission id asked whether it needs help (its latest landed copy).

    Adds ``label`` (asked for help) and ``tokens``: the answers as words
    ``q<question>=<number>``, ``q<question>:<option>`` and ``q<question>:skipped``,
    plus survey, audience, weekday and hour. The help answer itself never
    becomes a token.
    """
    asked = landed.where(true_text("needs_assistance_asked")
                         & F.col("needs_assistance").isNotNull()
                         & F.col("id").isNotNull())
    responded_at = text_to_timestamp("responded_at")
    survey = F.concat(F.lit("survey="), F.coalesce(text_to_long("pulse_id").cast("string"), F.lit("?")))
    audience = F.concat(F.lit("audience="), F.coalesce(F.lower("pulse_respondent_type"), F.lit("?")))

    def answer_tokens(a):
        qid = F.concat(F.lit("q"), F.coalesce(F.trim(a["question_id"]), F.lit("?")))
        picks = F.transform(
            F.coalesce(a["choices"], F.array()),
            lambda c: F.concat(qid, F.lit(":"), F.lower(F.rtrim(F.coalesce(c["choice"],
                                                                             F.lit("")))))
        )
        numbers = F.transform(
            F.coalesce(a["choices"], F.array()),
            lambda c: F.concat(qid, F.lit("="), F.coalesce(F.trim(c["number"]), F.lit("?"))))
        skipped = F.when(true_text(a["skipped"]), F.array(F.concat(qid, F.lit(":skipped"))))
        return F.concat(picks, numbers, F.coalesce(skipped, F.array().cast("array<string>")))

    tokens = F.flatten(F.transform(F.coalesce("responses", F.array()),
                                   lambda a: F.coalesce(answer_tokens(a),
                                                        F.array().cast("array<string>"))))
    when_tokens = F.array(
        F.concat(F.lit("weekday="), F.coalesce(F.dayofweek(responded_at).cast("string"), F.lit("?"))),
        F.concat(F.lit("hour="), F.coalesce(F.hour(responded_at).cast("string"), F.lit("?"))),
    )
    # Only the words travel to where a submission's copies meet, not the nested answers.
    copies = asked.select(
        "id", F.struct("fetched_at", "page_no").alias("_landed"),
        F.struct(true_text("needs_assistance").cast("double").alias("label"), responded_at.alias("responded_at"),
                 F.concat(tokens, F.array(survey, audience), when_tokens).alias("tokens")).alias("s"))
    latest = copies.repartition(grouping_tasks(landed), "id").groupBy("id").agg(F.max_by("s", "_landed").alias("s"))
    return latest.select("id", "s.label", "s.responded_at", "s.tokens")


def predict_needs_assistance(landed: DataFrame, split: datetime = datetime(2025, 1, 1),
                             features: int = 1 << 14) -> DataFrame:
    """Score submissions from ``split`` on by how likely they ask for help.

    A logistic regression over hashed answer tokens is trained on submissions
    responded before ``split``; Spark ML fits it in parallel over the partitions.
    The fitted pipeline is saved to the shared scratch folder and loaded back
    before scoring: that is how a team keeps a model per run, and the loaded model
    carries no training summary into the scoring tasks.
    """
    examples = assistance_examples(landed).checkpoint(eager=True)
    start = wall_clock(split)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=100),
    ])
    fitted = pipeline.fit(examples.where(F.col("responded_at") < start))
    path = f"{scratch_root(landed.sparkSession)}/models/needs-assistance-{uuid.uuid4().hex}"
    fitted.write().save(path)
    model = PipelineModel.load(path)
    return model.transform(examples.where(F.col("responded_at") >= start)).select(
        "id", vector_to_array("probability")[1].alias("score"))
