"""Streaming jobs over fetched feed pages.

Pages are read with the file source as they land and parsed by the same code as the
batch jobs. A micro-batch is bounded by its bytes, not by its number of files: each batch
has a fixed cost (state, lookups), which many small page files must not multiply. Outputs go through
sinks that survive restarts without loss or repeats:

* ``foreachBatch`` writes each micro-batch into its own ``batch_id=N`` partition
  with dynamic partition overwrite, so a batch replayed after a crash replaces
  its earlier attempt instead of adding to it;
* per-key "first occurrence" state (seen submission ids, raised alerts) lives in
  the state store of ``applyInPandasWithState``, checkpointed with the query.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from survey_mart.functions.conversions import text_to_long, text_to_timestamp, true_text
from survey_mart.operators.flatten import flatten_submissions
from survey_mart.plans.model import fact_rows
from survey_mart.plans.store import path_exists
from survey_mart.settings import LoadSettings
from survey_mart.schemas import FEED_PAGE
from survey_mart.sources.feed_pages import land_pages, rejected_pages

BATCH = "batch_id"

# Size of the page files (compressed) that one micro-batch reads, about.
BATCH_BYTES = 128 << 20


def page_stream(spark: SparkSession, pages_path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed pages as a stream from a folder (or file pattern) where page files land.

    A file can hold many pages, each with much JSON to parse, so pages are dealt over all cores.
    """
    reader = spark.readStream.schema(FEED_PAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(pages_path).repartition(spark.sparkContext.defaultParallelism)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch into its own partition, replacing any earlier attempt of it."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH).parquet(path))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows a batch-partitioned sink holds (empty when nothing was written yet)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    if path_exists(spark, path):
        df = spark.read.schema(full).parquet(path)
    else:
        df = spark.createDataFrame([], full)
    return df.drop(BATCH)


# ---- flatten --------------------------------------------------------------------------------

def flatten_feed(pages: DataFrame, staging_path: str, rejects_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Flatten pages into staging rows (with ``page_id``) as they land; rejects go aside."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(flatten_submissions(land_pages(batch), extra=["page_id"]), batch_id,
                    staging_path)
        write_batch(rejected_pages(batch), batch_id, rejects_path)
        batch.unpersist()

    writer = pages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---- first occurrence per key ------------------------------------------------------------------

def _first_rows(key_cols: list[str], order_cols: list[str], schema: T.StructType):
    """State function: emit a key's first row (least ``order_cols``) only the first time."""
    names = [f.name for f in schema.fields]

    def emit(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState):
        if state.exists:
            for _ in chunks:
                pass
            return
        best = None
        for chunk in chunks:
            if chunk.empty:
                continue
            top = chunk if len(chunk) == 1 else chunk.sort_values(order_cols, kind="mergesort").head(1)
            if best is None or tuple(top[order_cols].iloc[0]) < tuple(best[order_cols].iloc[0]):
                best = top
        if best is None:
            return
        state.update((True,))
        yield best[names]

    return emit


def first_occurrences(stream: DataFrame, key_cols: list[str], order_cols: list[str],
                      schema: T.StructType) -> DataFrame:
    """Per key, the row with the least ``order_cols``, passed on once and never again.

    Keys already emitted in earlier micro-batches are remembered in the state
    store; a key's rows within a batch are scanned chunk by chunk, so a key with
    very many rows never has to fit in memory at once.
    """
    return stream.groupBy(*key_cols).applyInPandasWithState(
        _first_rows(key_cols, order_cols, schema),
        outputStructType=schema,
        stateStructType="seen boolean",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


DEDUPE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("submission_index", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("participant_id", T.StringType()),
        T.StructField("responded_at", T.StringType()),
    ]
)


def first_submissions(pages: DataFrame) -> DataFrame:
    """Each fed submission id the first time it is seen (by page id, then position)."""
    subs = land_pages(pages).where(F.col("id").isNotNull()).select(
        *[f.name for f in DEDUPE_SCHEMA.fields]
    )
    return first_occurrences(subs, ["id"], ["page_id", "submission_index"], DEDUPE_SCHEMA)


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("participant_id", T.StringType()),
        T.StructField("pulse_window_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("responded_at", T.TimestampNTZType()),
        T.StructField("submission_index", T.IntegerType()),
    ]
)


def assistance_alerts(pages: DataFrame) -> DataFrame:
    """One alert per participant and window: their first fed request for help."""
    asks = land_pages(pages).where(
        true_text("needs_assistance") & F.col("participant_id").isNotNull()
    ).select(
        "participant_id",
        text_to_long("pulse_window_id").alias("pulse_window_id"),
        "id",
        "page_id",
        text_to_timestamp("responded_at").alias("responded_at"),
        "submission_index",
    )
    return first_occurrences(asks, ["participant_id", "pulse_window_id"],
                             ["page_id", "submission_index"], ALERT_SCHEMA)


def append_stream(rows: DataFrame, path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows to a batch-partitioned Parquet folder, exactly once."""
    writer = rows.writeStream.foreachBatch(
        lambda df, batch_id: write_batch(df, batch_id, path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---- distinct counts -----------------------------------------------------------------------------

def window_day_keys(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (window, day, id) and (window, day, participant) rows, each emitted once.

    Exact distinct counts cannot be kept as a streaming aggregate, so each stream
    de-duplicates its keys in the state store and appends them; the counts are a
    batch rollup of the two appended tables. No watermark: late submissions count
    however late they are.
    """
    subs = land_pages(pages).where(F.col("id").isNotNull()).select(
        text_to_long("pulse_window_id").alias("pulse_window_id"),
        F.to_date(text_to_timestamp("responded_at")).alias("response_date"),
        "id",
        "participant_id",
    )
    ids = subs.select("pulse_window_id", "response_date", "id").dropDuplicates(
        ["pulse_window_id", "response_date", "id"])
    people = subs.where(F.col("participant_id").isNotNull()).select(
        "pulse_window_id", "response_date", "participant_id"
    ).dropDuplicates(["pulse_window_id", "response_date", "participant_id"])
    return ids, people


def window_day_counts(ids: DataFrame, people: DataFrame) -> DataFrame:
    """Roll the appended distinct keys up into counts per window and response day."""
    subs = ids.groupBy("pulse_window_id", "response_date").agg(
        F.count(F.lit(1)).alias("submissions"))
    parts = people.groupBy("pulse_window_id", "response_date").agg(
        F.count(F.lit(1)).alias("participants"))
    both = subs.join(parts, [subs["pulse_window_id"].eqNullSafe(parts["pulse_window_id"]),
                             subs["response_date"].eqNullSafe(parts["response_date"])], "left")
    return both.select(
        subs["pulse_window_id"], subs["response_date"], "submissions",
        F.coalesce(parts["participants"], F.lit(0)).alias("participants"),
    )


# ---- facts -------------------------------------------------------------------------------------

def fact_stream(pages: DataFrame, dim_survey: DataFrame, dim_question: DataFrame,
                dim_respondent: DataFrame, settings: LoadSettings) -> DataFrame:
    """Fact rows of fed submissions against static dimensions, with their source ``page_id``.

    Every window loads (no look-back): a stream appends facts as pages land.
    """
    staging = flatten_submissions(land_pages(pages), extra=["page_id"])
    return fact_rows(staging, dim_survey, dim_question, dim_respondent, settings, as_of=None,
                     carry=["page_id"])
