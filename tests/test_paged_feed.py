"""The paged-feed data source fetches every page up to the first empty one, in parallel."""

import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from survey_mart.sources.feed_pages import land_pages
from survey_mart.sources.paged_feed import PagedFeed
from survey_mart.sources.tables import TableFolder

FETCH = "survey_mart.sources.paged_feed:read_captured_page"


def complete_array(body):
    try:
        return isinstance(json.loads(body), list)
    except ValueError:
        return False


def write_page(folder, i, body):
    with open(os.path.join(folder, f"page-{i}.json"), "w", encoding="utf-8") as fh:
        fh.write(body)


def captured_pages(spark, odd, held_back=0):
    bodies = [r["body"] for r in TableFolder(spark, odd).feed_pages.orderBy("page_id").collect()
              if r["http_status"] == 200 and complete_array(r["body"]) and r["body"] != "[]"]
    folder = tempfile.mkdtemp(prefix="captured-")
    for i, body in enumerate(bodies[:len(bodies) - held_back]):
        write_page(folder, i, body)
    return folder, bodies


def test_reads_all_pages_before_the_empty_one(spark, odd):
    spark.dataSource.register(PagedFeed)
    folder, bodies = captured_pages(spark, odd)
    pages = (spark.read.format("survey_feed").option("fetch", FETCH)
             .option("captured", folder).option("partitions", 3).load())
    rows = pages.collect()
    assert sorted(r["page_no"] for r in rows) == list(range(len(bodies) + 1))
    assert [r["body"] for r in sorted(rows, key=lambda r: r["page_no"])][-1] == "[]"
    got = Counter(r["id"] for r in land_pages(pages).collect())
    want = Counter(s["id"] for b in bodies for s in json.loads(b))
    assert got == want
    assert pages.rdd.getNumPartitions() == 3


def test_an_empty_feed_has_one_page(spark):
    spark.dataSource.register(PagedFeed)
    folder = tempfile.mkdtemp(prefix="captured-empty-")
    pages = (spark.read.format("survey_feed").option("fetch", FETCH)
             .option("captured", folder).load())
    assert pages.count() == 1
    assert land_pages(pages).where(F.col("id").isNotNull()).count() == 0


def test_stream_reads_each_page_once_as_the_feed_grows(spark, odd):
    from survey_mart.plans.store import scratch_root
    import uuid

    spark.dataSource.register(PagedFeed)
    # The last captured page is held back: the feed first ends one page earlier.
    folder, bodies = captured_pages(spark, odd, held_back=1)
    root = f"{scratch_root(spark)}/feed-stream-{uuid.uuid4().hex}"

    def run():
        stream = (spark.readStream.format("survey_feed").option("fetch", FETCH)
                  .option("captured", folder).option("partitions", 2).load())
        q = (stream.writeStream.format("parquet").option("path", f"{root}/out")
             .option("checkpointLocation", f"{root}/ckpt").trigger(availableNow=True).start())
        q.awaitTermination()
        assert q.exception() is None

    run()
    first = sorted(r["page_no"] for r in spark.read.parquet(f"{root}/out").collect())
    assert first == list(range(len(bodies) - 1))
    write_page(folder, len(bodies) - 1, bodies[-1])
    run()
    run()
    pages = spark.read.parquet(f"{root}/out")
    assert sorted(r["page_no"] for r in pages.collect()) == list(range(len(bodies)))
    got = Counter(r["id"] for r in land_pages(pages).collect())
    assert got == Counter(s["id"] for b in bodies for s in json.loads(b))
