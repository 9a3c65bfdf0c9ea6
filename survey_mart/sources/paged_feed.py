"""The survey feed's paged API as a Spark data source: pages fetched in parallel.

The API serves pages 0, 1, 2, ... and answers past the last one with an empty
array. The reader finds that end with a handful of probes from the driver
(doubling, then bisecting), splits the page range over partitions and fetches
each range on an executor, retrying failed pages a bounded number of times. The
rows have the ``feed_pages`` schema (page id, fetch time, page number, HTTP
status, body; the page id is the page number within one fetch), so
``sources.feed_pages`` parses them like landed pages.

How a page is fetched is injected: the ``fetch`` option names a function
``module:function`` taking ``(page_no, params)`` and returning
``(http_status, body)``; ``params`` carries the feed filters (``after``,
``pulse_id``, ``pulse_window_id``) and the token read from the environment
variable named by ``token_env``, so the token never appears in options or plans.

    spark.dataSource.register(PagedFeed)
    pages = (spark.read.format("survey_feed")
             .option("fetch", "mypkg.http:get_page").option("after", "2025-06-01")
             .option("partitions", 16).load())

``spark.readStream.format("survey_feed")`` reads the same feed as a stream whose
offsets are page numbers: each micro-batch fetches the pages that appeared since
the last one.
"""

from __future__ import annotations

import importlib
import json
import os
import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from survey_mart.schemas import FEED_PAGE

FILTER_OPTIONS = ("after", "pulse_id", "pulse_window_id", "captured")


def _load(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def _is_array(body: str) -> bool:
    try:
        return isinstance(json.loads(body), list)
    except ValueError:
        return False


def _is_end(status: int, body: str) -> bool:
    return status == 200 and json.loads(body) == []


@dataclass
class PageRange(InputPartition):
    first: int
    last: int  # exclusive


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.fetch_path = options["fetch"]
        self.partitions_wanted = int(options.get("partitions", "8"))
        self.retries = int(options.get("retries", "3"))
        self.backoff = float(options.get("backoff_seconds", "1.0"))
        self.max_pages = int(options.get("max_pages", str(1 << 24)))
        self.token_env = options.get("token_env")
        self.params = {k: options[k] for k in FILTER_OPTIONS if options.get(k) is not None}
        self.fetched_at = datetime.now(timezone.utc)

    def _params(self) -> dict[str, str]:
        params = dict(self.params)
        if self.token_env:
            params["token"] = os.environ.get(self.token_env, "")
        return params

    def _get(self, page_no: int) -> tuple[int, str]:
        """One page, fetched again while it fails.

        A page that still fails is an error: passing it on would lose its submissions, as
        the next run's cursor or the stream's next offset lies beyond it.
        """
        fetch = _load(self.fetch_path)
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.backoff * (2 ** (attempt - 1)))
            try:
                status, body = fetch(page_no, self._params())
            except (OSError, HTTPException) as failure:
                # A timeout or a broken connection; only its kind is told, as its text may hold the token.
                status, body = type(failure).__name__, ""
            if status == 200 and _is_array(body):
                return status, body
        raise RuntimeError(f"page {page_no} of the feed still fails after {self.retries} retries (status {status})")

    def end_page(self) -> int:
        """The first empty page: double until one is empty, then bisect."""
        if _is_end(*self._get(0)):
            return 0
        low, high = 0, 1
        while not _is_end(*self._get(high)):
            low, high = high, high * 2
            if high > self.max_pages:
                raise RuntimeError(f"no empty page before page {self.max_pages}")
        while high - low > 1:
            mid = (low + high) // 2
            if _is_end(*self._get(mid)):
                high = mid
            else:
                low = mid
        return high

    def partitions(self) -> list[PageRange]:
        return _ranges(0, self.end_page() + 1, self.partitions_wanted)

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page_no in range(partition.first, partition.last):
            status, body = self._get(page_no)
            yield (page_no, self.fetched_at, page_no, status, body)


def _ranges(first: int, last: int, wanted: int) -> list[PageRange]:
    """``[first, last)`` split into at most ``wanted`` contiguous page ranges."""
    if last <= first:
        return []
    count = max(1, min(wanted, last - first))
    step = -(-(last - first) // count)
    return [PageRange(p, min(p + step, last)) for p in range(first, last, step)]


class PagedFeedStreamReader(DataSourceStreamReader):
    """The paged feed as a stream: offsets are page numbers, kept in the query checkpoint.

    Each micro-batch fetches the pages between the last committed offset and the
    current end of the feed, so every page is read once across restarts; pages that
    appear later (a growing feed) arrive in later batches.
    """

    def __init__(self, options: dict[str, str]):
        self.pages = PagedFeedReader(options)

    def initialOffset(self) -> dict:
        return {"page": 0}

    def latestOffset(self) -> dict:
        return {"page": self.pages.end_page()}

    def partitions(self, start: dict, end: dict) -> list[PageRange]:
        return _ranges(int(start["page"]), int(end["page"]), self.pages.partitions_wanted)

    def read(self, partition: PageRange) -> Iterator[tuple]:
        return self.pages.read(partition)

    def commit(self, end: dict) -> None:
        pass


class PagedFeed(DataSource):
    """``spark.read.format("survey_feed")``: pages of the survey feed, fetched in parallel."""

    @classmethod
    def name(cls) -> str:
        return "survey_feed"

    def schema(self) -> StructType:
        return FEED_PAGE

    def reader(self, schema: StructType) -> PagedFeedReader:
        return PagedFeedReader(self.options)

    def streamReader(self, schema: StructType) -> PagedFeedStreamReader:
        return PagedFeedStreamReader(self.options)


def read_captured_page(page_no: int, params: dict[str, str]) -> tuple[int, str]:
    """Fetch function over pages captured earlier as ``<folder>/page-<n>.json``.

    ``params['captured']`` names the folder; a missing page reads as the empty
    page that ends the feed. Useful to replay a recorded feed through the reader.
    """
    path = os.path.join(params["captured"], f"page-{page_no}.json")
    if not os.path.exists(path):
        return 200, "[]"
    with open(path, encoding="utf-8") as fh:
        return 200, fh.read()
