"""Keep the whole survey model current while feed pages arrive.

Every micro-batch adds its rows to the model under its own ``batch_id``, so a batch that is
repeated after a stop replaces its earlier attempt. What earlier batches wrote is the
stream's memory: staging answers wait there until their survey, question and respondent
exist. However the pages are cut into batches, the tables end up with the rows that one
model load over all of them would append:

* a dimension row is new unless the given tables hold its key or an earlier batch added it;
* a survey that matches answers of earlier batches brings these answers up again;
* facts are those of the batch's own answers, and those of earlier answers to windows still
  recent that meet a question or a respondent added just now.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from survey_mart.functions.conversions import fold
from survey_mart.operators.flatten import flatten_submissions
from survey_mart.operators.lookups import broadcast_if_small, scoped_surveys
from survey_mart.plans import model
from survey_mart.plans.feed import validate_submissions
from survey_mart.plans.store import path_exists
from survey_mart.schemas import MODEL_TABLES, STAGING
from survey_mart.settings import LoadSettings
from survey_mart.sources.feed_pages import land_pages
from survey_mart.streaming.feed_stream import BATCH, write_batch

# What makes two added rows of a dimension the same row. Folded columns may differ in spelling.
IDENTITY = {
    "dim_survey": ["window_start", "window_end"],
    "dim_respondent": [f.name for f in MODEL_TABLES["dim_respondent"].fields],
    "dim_response_item": ["sentiment", "value"],
    "dim_question": ["survey_key", "response_type"],
}
FOLDED_IDENTITY = {
    "dim_survey": ["name", "audience"],
    "dim_respondent": [],
    "dim_response_item": ["response_orig"],
    "dim_question": ["question", "domain"],
}


def identity(name: str) -> Column:
    """A dimension row's identity as one text, NULLs kept apart from empty values."""
    parts = [F.col(c).cast("string").alias(c) for c in IDENTITY[name]] + [fold(c).alias(c) for c in FOLDED_IDENTITY[name]]
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


class ModelStream:
    """Tables that a stream of feed pages adds to given model tables, under ``root``."""

    def __init__(self, root: str, given: dict[str, DataFrame], students: DataFrame, schools: DataFrame,
                 settings: LoadSettings, as_of: datetime | None):
        self.root, self.given, self.settings, self.as_of = root.rstrip("/"), given, settings, as_of
        self.students, self.schools = students, schools
        self.spark = students.sparkSession

    def added(self, name: str, before: int | None = None) -> DataFrame:
        """Rows the stream added to a table, with their batch; ``before`` leaves out that batch and later ones."""
        columns = STAGING if name == "staging" else MODEL_TABLES[name]
        schema = T.StructType(list(columns.fields) + [T.StructField(BATCH, T.LongType())])
        path = f"{self.root}/{name}"
        rows = self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) \
            else self.spark.createDataFrame([], schema)
        return rows if before is None else rows.where(F.col(BATCH) < before)

    def _add(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's new rows of a dimension, those added before left out, and read them back."""
        rows = rows.withColumn("_identity", identity(name))
        known = self.added(name, batch_id).select(identity(name).alias("_identity"))
        write_batch(rows.join(known, "_identity", "left_anti").drop("_identity"), batch_id, f"{self.root}/{name}")
        return self.added(name).where(F.col(BATCH) == batch_id).drop(BATCH)

    def _with_given(self, name: str, *more: DataFrame) -> DataFrame:
        rows = self.given[name].select(*[f.name for f in MODEL_TABLES[name].fields])
        for added in more:
            rows = rows.unionByName(added)
        return rows

    def load(self, pages: DataFrame, batch_id: int) -> None:
        """Add one batch of pages to the model; submissions that fail validation are kept aside whole."""
        s = self.settings
        checked = validate_submissions(land_pages(pages)).persist()
        write_batch(checked.where(F.size("failures") > 0), batch_id, f"{self.root}/quarantine")
        write_batch(flatten_submissions(checked.where(F.size("failures") == 0).drop("failures")), batch_id,
                    f"{self.root}/staging")
        checked.unpersist()
        fresh = self.added("staging").where(F.col(BATCH) == batch_id).drop(BATCH)
        earlier = self.added("staging", batch_id).drop(BATCH)
        before = {name: self.added(name, batch_id).drop(BATCH) for name in IDENTITY}

        surveys = self._add("dim_survey", model.new_surveys(fresh, self.given["dim_survey"], s), batch_id)
        all_surveys = self._with_given("dim_survey", before["dim_survey"], surveys)
        windows = broadcast_if_small(scoped_surveys(surveys, s).select(
            fold("name").alias("_name"), F.col("window_end").alias("_end")).distinct(), s.broadcast_max_rows)
        again = earlier.join(windows, (fold("pulse_name") == F.col("_name"))
                             & (F.col("pulse_window_end_date") == F.col("_end")), "left_semi")
        answers = fresh.unionByName(again)

        people = self._add("dim_respondent", model.new_respondents(
            answers, all_surveys, self.students, self.schools, self.given["dim_respondent"], s), batch_id)
        self._add("dim_response_item", model.new_response_items(fresh, self.given["dim_response_item"], s), batch_id)
        # Items added by a load have no type yet, so only the given ones type a question.
        questions = self._add("dim_question", model.new_questions(
            answers, all_surveys, self.given["dim_response_item"], self.given["dim_question"], s), batch_id)

        known_questions = self._with_given("dim_question", before["dim_question"])
        all_people = self._with_given("dim_respondent", before["dim_respondent"], people)
        facts = lambda rows, asked, who: model.fact_rows(rows, all_surveys, asked, who, s, self.as_of)
        write_batch(facts(fresh, known_questions.unionByName(questions), all_people)
                    .unionByName(facts(earlier, questions, all_people))
                    .unionByName(facts(earlier, known_questions, people)), batch_id, f"{self.root}/fact_response")

    def start(self, pages: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start loading a stream of pages; a restart with the same ``checkpoint`` loses and repeats nothing."""
        writer = pages.writeStream.foreachBatch(self.load).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def counts(self) -> dict[str, int]:
        """Rows added to each model table so far."""
        return {name: self.added(name).count() for name in MODEL_TABLES}
