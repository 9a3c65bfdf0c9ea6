"""Streaming jobs give the batch results, exactly once, also across a restart."""

import uuid
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from survey_mart import jobs
from survey_mart.functions.conversions import text_to_long, text_to_timestamp, true_text
from survey_mart.operators.flatten import flatten_submissions
from survey_mart.plans.model import fact_rows
from survey_mart.plans.store import scratch_root
from survey_mart.schemas import STAGING
from survey_mart.settings import LoadSettings
from survey_mart.sources.feed_pages import land_pages
from survey_mart.sources.tables import TableFolder
from survey_mart.streaming import feed_stream
from pyspark.sql import types as T


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_flatten_stream_survives_restart_between_landings(spark, odd):
    pages = TableFolder(spark, odd).feed_pages
    root = f"{scratch_root(spark)}/stream-restart-{uuid.uuid4().hex}"
    cut = pages.approxQuantile("page_id", [0.5], 0.0)[0]
    landing = f"{root}/landing"

    def run():
        q = feed_stream.flatten_feed(feed_stream.page_stream(spark, landing, 1),
                                     f"{root}/staging", f"{root}/rejected", f"{root}/ckpt")
        feed_stream.run_until_caught_up(q)

    pages.where(F.col("page_id") < cut).coalesce(1).write.parquet(f"{landing}/part=1")
    run()
    pages.where(F.col("page_id") >= cut).coalesce(1).write.parquet(f"{landing}/part=2")
    run()
    run()
    schema = T.StructType([T.StructField("page_id", T.LongType())] + list(STAGING.fields))
    got = feed_stream.read_batches(spark, f"{root}/staging", schema)
    want = flatten_submissions(land_pages(pages), extra=["page_id"])
    assert got.count() > 0
    assert bag(got) == bag(want)
    rejected = spark.read.parquet(f"{root}/rejected")
    assert rejected.count() == pages.count() - pages.join(
        land_pages(pages).select("page_id").distinct(), "page_id").count() - pages.where(
        F.col("body") == "[]").count()


def test_dedupe_stream_matches_first_occurrence(spark, odd):
    fed = land_pages(TableFolder(spark, odd).feed_pages).where(F.col("id").isNotNull())
    first = Window.partitionBy("id").orderBy("page_id", "submission_index")
    want = fed.withColumn("_n", F.row_number().over(first)).where("_n = 1").select(
        "page_id", "submission_index", "id", "participant_id", "responded_at")
    assert bag(jobs.stream_dedupe_submissions(spark, odd)) == bag(want)


def test_alert_stream_matches_first_request(spark, odd):
    fed = land_pages(TableFolder(spark, odd).feed_pages)
    asks = fed.where(true_text("needs_assistance") & F.col("participant_id").isNotNull()).select(
        "participant_id", text_to_long("pulse_window_id").alias("pulse_window_id"), "id",
        "page_id", text_to_timestamp("responded_at").alias("responded_at"), "submission_index")
    first = Window.partitionBy("participant_id", "pulse_window_id").orderBy(
        "page_id", "submission_index")
    want = asks.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop(
        "_n", "submission_index")
    got = jobs.stream_assistance_alerts(spark, odd)
    assert got.count() > 0
    assert bag(got) == bag(want)


def test_window_day_counts_match_batch_distinct_counts(spark, odd):
    fed = land_pages(TableFolder(spark, odd).feed_pages).where(F.col("id").isNotNull())
    want = fed.groupBy(
        text_to_long("pulse_window_id").alias("pulse_window_id"),
        F.to_date(text_to_timestamp("responded_at")).alias("response_date"),
    ).agg(F.countDistinct("id").alias("submissions"),
          F.countDistinct("participant_id").alias("participants"))
    assert bag(jobs.stream_window_day_counts(spark, odd)) == bag(want)


def test_fact_stream_matches_batch_facts(spark, odd):
    t = TableFolder(spark, odd)
    staging = flatten_submissions(land_pages(t.feed_pages), extra=["page_id"])
    want = fact_rows(staging, t.dim_survey, t.dim_question, t.dim_respondent, LoadSettings(),
                     as_of=None, carry=["page_id"])
    assert bag(jobs.stream_fact_load(spark, odd)) == bag(want)


def test_many_small_page_files_make_one_batch(spark, tmp_path):
    # Made-up pages: submission "b" comes again on every page.
    pages = [(n, n, 200, f'[{{"id": "a{n}"}}, {{"id": "b"}}]') for n in range(6)]
    spark.createDataFrame(pages, "page_id long, page_no int, http_status int, body string").withColumn(
        "fetched_at", F.lit("2025-06-01").cast("timestamp")).repartition(6, "page_id").write.option(
        "maxRecordsPerFile", 1).parquet(f"{tmp_path}/feed_pages.parquet")
    first = feed_stream.first_submissions(jobs._pages_stream(spark, str(tmp_path)))
    feed_stream.run_until_caught_up(feed_stream.append_stream(first, f"{tmp_path}/out", f"{tmp_path}/ckpt"))
    out = spark.read.parquet(f"{tmp_path}/out")
    assert {r["batch_id"] for r in out.collect()} == {0}
    assert {(r["id"], r["page_id"]) for r in out.collect()} == {(f"a{n}", n) for n in range(6)} | {("b", 0)}


def test_streamed_pages_are_dealt_over_all_cores(spark, odd):
    stream = jobs._pages_stream(spark, odd)
    assert f"Repartition {spark.sparkContext.defaultParallelism}, true" in stream._jdf.queryExecution().logical().toString()
