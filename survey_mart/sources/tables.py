"""Named Parquet tables in one folder, read with declared schemas where the job needs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from survey_mart import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over the default parallelism when its scan has fewer splits.

    A landed feed is normally many files, and this is a no-op; a small feed stored
    as one row group would otherwise unnest every submission in a single task.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as planned.
        return df
    return df.repartition(target) if splits < target else df


# This many landed submissions are grouped by one task, about.
SUBMISSIONS_PER_TASK = 50_000


def grouping_tasks(landed: DataFrame) -> int:
    """Number of tasks to group landed submissions in: more for a longer history, never larger ones."""
    return max(landed.sparkSession.sparkContext.defaultParallelism, landed.count() // SUBMISSIONS_PER_TASK + 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; the feed tables with their declared schema."""
    declared = {
        "pulse_responses": schemas.LANDED_SUBMISSION,
        "feed_pages": schemas.FEED_PAGE,
        "recovered_pages": schemas.FEED_PAGE,
    }.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    df = reader.parquet(table_path(folder, name))
    return spread(df) if name in SPREAD else df


# Tables whose rows each carry much nested work (unnesting, JSON parsing).
SPREAD = {"pulse_responses", "feed_pages", "recovered_pages"}


class TableFolder:
    """The input tables of a job: landed feed, fetched pages, lookups and the model."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
