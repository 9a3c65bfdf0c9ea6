"""Count the tokens of every text without shuffling words.

Two tables map a word to its number of tokens. The first holds the corpus's frequent
words: a sketch over all texts names them, and a table of bounded size goes to every
worker. The second is the worker's own: words missing from the first are encoded once
and remembered, within a memory bound. Which words either table holds changes the speed
only, never a count.
"""

from __future__ import annotations

from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_mart.llm.words import (CACHE_CHARS, ENTRY_CHARS, ID_BYTES, WordSpeller, load_tokenizer,
                                   make_room, runs, share_tokenizer, slices)

# Sketches of frequent words left for the last merging step, however many partitions there are.
MERGED = 128

_counters: dict[tuple[int, int], "WordLengths"] = {}


def frequent_words(docs: DataFrame, size: int, longest: int = 40) -> list[str]:
    """At most ``size`` words, of up to ``longest`` characters, that occur most often in all texts.

    Sketches keep bounded counts per partition and are merged in two steps, so no words are
    shuffled and no task reads more than MERGED sketches at the end.
    """
    words = docs.select(F.explode(F.split("text", "[ \n]")).alias("word"))
    sketches = (words.where(F.length("word").between(1, longest))
                .groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGED)))
                .agg(F.expr(f"approx_top_k_accumulate(word, {2 * size})").alias("sketch")))
    # Grouped, as Spark cannot merge no sketches at all: a table without words gives no row.
    merged = sketches.groupBy(F.lit("all")).agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"))
    top = merged.select(F.expr(f"approx_top_k_estimate(sketch, {size})").alias("top")).first()
    return [row["item"] for row in top["top"]] if top else []


class WordLengths:
    """Numbers of tokens by word: the shared table, and this worker's own below it."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        self.speller = WordSpeller(load_tokenizer(definition))
        self.known = dict(frequent)  # and, after these, the words that this worker met
        self.held = 0

    @classmethod
    def of_worker(cls, shared: Broadcast, frequent: Broadcast) -> "WordLengths":
        key = (hash(shared.value), len(frequent.value))
        if key not in _counters:
            _counters.clear()
            _counters[key] = cls(shared.value, frequent.value)
        return _counters[key]

    def lengths(self, words: list[str]) -> dict[str, int]:
        return {word: len(ids) // ID_BYTES for word, ids in self.speller.spell(words).items()}

    def count(self, texts: list[str]):
        """Yield the number of tokens of each text."""
        for part in slices(texts):
            rows = [runs(text) for text in part]
            if self.held > CACHE_CHARS:
                self.known, self.held = make_room(self.known, self.held)
            new = set(chain.from_iterable(rows)).difference(self.known)
            self.held += sum(map(len, new)) + ENTRY_CHARS * len(new)
            self.known.update(self.lengths(list(new)))
            for row in rows:
                yield sum(map(self.known.__getitem__, row))


def count_tokens(docs: DataFrame, tokenizer: str, table_size: int = 16_384) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row; a NULL text counts as empty, with 0 tokens.

    No special tokens are added; their strings inside a text count as the tokenizer sees
    them. Repeated rows are counted each; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shared = share_tokenizer(spark, tokenizer)
    words = frequent_words(docs, table_size)
    frequent = spark.sparkContext.broadcast(WordLengths(shared.value, {}).lengths(words))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def count(batches):
        lengths = WordLengths.of_worker(shared, frequent)
        for batch in batches:
            counts = pa.array(lengths.count(batch.column("text").to_pylist()), pa.int64())
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), counts], schema=schema)

    sized = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
