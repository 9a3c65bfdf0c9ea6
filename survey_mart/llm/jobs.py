"""One runnable function per job over a folder of Parquet tables: ``job(spark, folder)``.

Jobs that need a tokenizer read it from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_mart.llm import (chat, class_model, encoding, exact_dedup, language_id, main_text, near_dedup,
                             packing, resampling, token_counts, top_k, toxicity, vector_codes)
from survey_mart.sources.tables import table_path

MAX_TOKENS = 2048


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.token_pieces(docs, tokenizer_file(), MAX_TOKENS)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, MAX_TOKENS, packing.group_count(docs, MAX_TOKENS))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_documents(spark, read(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    encoded = encoding.encode_documents(read(spark, folder, "documents"), tokenizer_file())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counts = token_counts.count_tokens(read(spark, folder, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents")).drop("row")


def remainder(divisor: int):
    """The remainder of a checksum of ``doc_id``, which splits documents alike on every run."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learnt from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents").withColumn("held_out", remainder(3) == 1)
    model = language_id.learn(docs.where("not held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector."""
    return top_k.top_k(top_k.integer_vectors(read(spark, folder, "embeddings")))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for every vector, with what it loses, also in sum over the vectors of its label."""
    coded, books = vector_codes.compress(read(spark, folder, "embeddings"))
    coded = coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label").checkpoint()
    # A label's sum comes from partial sums, so a very common label gathers nowhere.
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the quarter drawn by it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    gains = resampling.bucket_gains(resampling.bucket_counts(docs), resampling.bucket_counts(read(spark, folder, "benchmark")))
    drawn = resampling.draw(resampling.weigh(docs, gains).drop("text"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learnt from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, read(spark, folder, "labels").where(remainder(3) != 1))
    return toxicity.score(docs.withColumn("held_out", remainder(3) == 1), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its class of near duplicates, named by the one that stays."""
    return near_dedup.near_duplicates(read(spark, folder, "documents")).drop("row")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learnt from nine tenths of them."""
    docs = read(spark, folder, "documents").withColumn("held_out", remainder(10) == 0)
    return class_model.score_documents(docs)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, folder, "pages")
    return main_text.main_texts(pages, main_text.learn(pages)).withColumn("n_chars", F.length("text").cast("long"))


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of every conversation with its recovered role, rendered for training."""
    turns = read(spark, folder, "conversations")
    return chat.rendered_turns(turns, chat.learn(turns))


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The documents written in a language: those without any letter go.

    Without labelled documents to learn from, all languages count as one.
    """
    langs, table = language_id.learn(docs)
    if not langs:
        langs, table = ["any"], np.zeros((language_id.BUCKETS, 1), np.float32)
    found = language_id.identify(docs, (langs, table))
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)
