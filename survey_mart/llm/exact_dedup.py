"""Exact duplicates by naming blocks of text.

A text is cut into blocks of equal size. Sorting the distinct blocks gives each an integer
name, equal for equal blocks only. Neighbouring names are then paired and the distinct
pairs named the same way, until every document has one name: two documents have the same
number of blocks and the same name exactly when their texts are equal, so nothing rests on
a hash being free of collisions.

Only one copy of a block per batch of documents travels to be sorted; the other places
where it occurs refer to that one. So a text that a third of all documents share is neither
shuffled as often nor gathered in one task.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survey_mart.plans.store import scratch_root

BLOCKS = "row long, place int, first_row long, first_place int, block binary"
PLACES = "row long, place int, first_row long, first_place int, doc_id long, blocks int, text_sha256 string"


def normalised(text: str | None) -> bytes:
    """The text in UTF-8 with only A-Z lower-cased; NULL counts as empty."""
    return (text or "").encode().lower()


def _blocks(docs: DataFrame, size: int, with_text: bool) -> DataFrame:
    """Each block's place and the place of its first copy in the same batch.

    With text: only those first copies, with the block itself.
    """
    schema = BLOCKS if with_text else PLACES

    def cut(batches):
        for batch in batches:
            first, rows = {}, []
            for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
                text = normalised(text)
                count = max(1, -(-len(text) // size))
                digest = None if with_text else hashlib.sha256(text).hexdigest()
                for place in range(count):
                    block = text[place * size:(place + 1) * size]
                    known = block in first
                    at = first.setdefault(block, (row, place))
                    if not with_text:
                        rows.append((row, place, *at, doc_id, count, digest))
                    elif not known:
                        rows.append((row, place, *at, block))
            names = [part.split()[0] for part in schema.split(", ")]
            kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
            types = [kinds[part.split()[1]] for part in schema.split(", ")]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.mapInArrow(cut, schema)


def _name(*values: str) -> Column:
    """An integer that only equal values share: their bucket, and their rank in it when sorted.

    Which of the 2^20 buckets a value falls into only spreads the sorting.
    """
    bucket = F.pmod(F.xxhash64(*values), F.lit(1 << 20))
    rank = F.dense_rank().over(Window.partitionBy(bucket).orderBy(*values))
    return F.shiftleft(bucket, 40) + rank


def identities(docs: DataFrame, block_bytes: int = 16_384) -> DataFrame:
    """``(row, doc_id, blocks, name, text_sha256)``: equal ``(blocks, name)`` exactly for equal texts.

    ``docs`` has a unique ``row``. The result is checkpointed.
    """
    scratch_root(docs.sparkSession)
    first = ["first_row", "first_place"]
    names = _blocks(docs, block_bytes, True).select(*first, _name("block").alias("name"))
    places = _blocks(docs, block_bytes, False).join(names, first).drop(*first).checkpoint()
    whole = places.where("place = 0").select("row", "doc_id", "blocks", "name", "text_sha256")
    parts = places.where("blocks > 1").select("row", "place", "name")
    last = parts.agg(F.max("place")).first()[0] or 0
    if not last:
        return whole
    while last:
        side = lambda k: F.max(F.when(F.col("place") % 2 == k, F.col("name")))
        pairs = parts.groupBy("row", (F.floor(F.col("place") / 2)).cast("int").alias("place")).agg(
            side(0).alias("a"), F.coalesce(side(1), F.lit(-1)).alias("b")).checkpoint()
        # Checkpointed, so that the join can split a pair that very many documents share.
        named = pairs.select("a", "b").distinct().withColumn("name", _name("a", "b")).checkpoint()
        parts = pairs.join(named, ["a", "b"]).select("row", "place", "name").checkpoint()
        last //= 2
    joined = parts.select("row", F.col("name").alias("joined"))
    return (whole.join(joined, "row", "left").withColumn("name", F.coalesce("joined", "name"))
            .drop("joined").checkpoint())


def exact_duplicates(docs: DataFrame, block_bytes: int = 16_384) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256, row)`` for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; a NULL text counts as empty. Of
    equal texts the row with the largest ``doc_id`` is kept (a NULL id is the smallest), and
    of rows that repeat that id, one. ``row`` numbers the rows in reading order
    (``numbered``): ``docs`` must come from files or a checkpoint, so that it is the same
    whenever it is read. Other columns are ignored.
    """
    named = identities(numbered(docs).select("row", F.col("doc_id").cast("long"), F.col("text").cast("string")),
                       block_bytes)
    groups = (named.groupBy("blocks", "name")
              .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
              .checkpoint())
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", "row")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row``, which replaces a column of that name."""
    return docs.withColumn("row", F.monotonically_increasing_id())


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    kept = exact_duplicates(docs).where("kept").select(F.col("row").alias("_row"))
    return (docs.withColumn("_row", F.monotonically_increasing_id())
            .join(kept, "_row", "left_semi").drop("_row"))
