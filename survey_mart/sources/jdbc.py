"""Relational tables over JDBC: batched writes and partitioned parallel reads.

Credentials travel as connection properties (``user``, ``password``), never inside
the URL; Spark redacts option values whose names match
``spark.redaction.regex`` (``password`` among them) in plans and logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 10_000, mode: str = "overwrite",
                keep_definition: bool = True) -> None:
    """Write ``df`` to ``table``, ``batch_size`` rows per insert batch.

    With ``mode='overwrite'`` and ``keep_definition`` the table is truncated rather
    than dropped, so its column types and grants stay.
    """
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .options(**properties)
        .mode(mode)
    )
    if mode == "overwrite" and keep_definition:
        writer = writer.option("truncate", "true")
    writer.save()


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str]):
    """Least and greatest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = (spark.read.format("jdbc").option("url", url).option("dbtable", query)
           .options(**properties).load().first())
    return row["lo"], row["hi"]


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, partitions: int = 8,
               fetch_size: int = 10_000) -> DataFrame:
    """Read ``table``; with a numeric, date or timestamp ``partition_column`` the read is
    split into ``partitions`` range queries that run in parallel."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", fetch_size)
        .options(**properties)
    )
    if partition_column is not None:
        lo, hi = column_bounds(spark, url, table, partition_column, properties)
        if lo is not None and hi is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lo)).option("upperBound", str(hi))
                      .option("numPartitions", partitions))
    return reader.load()
