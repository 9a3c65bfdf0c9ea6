"""Prepare a document collection for training: identify languages, drop copies, pack sequences.

``run`` applies the stages one after another; each stage's result is written as Parquet and
read again as the next one's input, so a failed stage can be repeated alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from survey_mart.llm import jobs
from survey_mart.plans.store import scratch_root

# All stages but the last return the columns of documents.
STAGES = [
    ("language identification", jobs.in_known_language),
    ("exact duplicates", jobs.without_exact_duplicates),
    ("near duplicates", jobs.without_near_duplicates),
    ("sequence packing", jobs.packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir`` that every stage keeps."""
    folder = f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
