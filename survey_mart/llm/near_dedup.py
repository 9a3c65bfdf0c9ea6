"""Groups of near-duplicate texts by weighted minimum hashing.

A text is the multiset of its five-word shingles, and two texts are near duplicates when
the shared part of their multisets (sum of smaller counts over sum of larger ones) is 0.8
or more. Signatures follow BagMinHash: the counts are levels, the levels form intervals
that double in size, and every shingle has a Poisson process of points on each interval.
A point has a time, a level and a signature slot; it counts if its level lies within the
shingle's count, and each slot keeps its earliest point. The chance that two texts agree
in a slot is their similarity. A process is followed only until it is later than every
slot, so a text costs about one point per shingle, not one per shingle and slot.

Slots are banded, and texts that agree in a whole band are candidates. First, the texts of some
bands are compared with one text of their band, which joins most copies into classes. Then
the bands that still hold several classes are compared in full, in blocks of bounded size that
give only links between classes; texts of one class are not compared again. Joins merge sorted
sides, as a broadcast would gather candidates on Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_mart.llm.exact_dedup import numbered
from survey_mart.operators.components import linked_groups
from survey_mart.plans.store import scratch_root

WIDTH = 5
BANDS, BAND_SLOTS = 28, 5  # misses a pair of similarity 0.8 once in 70,000
SLICE_WORDS = 400_000
FIRST_BANDS = 4  # compared with one text of the band before the rest
BLOCK_BYTES = 1 << 20  # of text; two blocks are compared in one task


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of a common generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_counts(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, shingle, count)`` of texts given as word hashes; a shorter text is one shingle."""
    lengths = np.diff(offsets)
    number = np.where(lengths > 0, np.maximum(lengths - WIDTH + 1, 1), 0)
    text = np.repeat(np.arange(len(lengths)), number)
    at = np.arange(len(text)) + np.repeat(offsets[:-1] - (np.cumsum(number) - number), number)
    end = offsets[1:][text]
    shingle = np.zeros(len(text), np.uint64)
    for _ in range(WIDTH):
        word = np.where(at < end, words[np.minimum(at, len(words) - 1)], np.uint64(0))
        shingle = (shingle ^ word) * np.uint64(0x9E3779B97F4A7C15)
        shingle ^= shingle >> np.uint64(29)
        at = at + 1
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1]))[:len(text)])
    return text[first], shingle[first], np.diff(np.append(first, len(text)))


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """Per text and slot, the identity of the earliest point (texts x slots)."""
    # Intervals of levels: (0, 1], (1, 2], (2, 4], (4, 8] and so on, as far as the count reaches.
    intervals = 1 + np.ceil(np.log2(count)).astype(np.int64)
    item = np.repeat(np.arange(len(text)), intervals)
    interval = np.arange(len(item)) - np.repeat(np.cumsum(intervals) - intervals, intervals)
    below = np.where(interval > 0, 1 << np.maximum(interval - 1, 0), 0)
    size = np.maximum(below, 1)
    text, count = text[item], count[item]
    seed = _mix(shingle[item] + interval.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    time = np.zeros(len(item))
    earliest = np.full(texts * slots, np.inf)
    winner = np.zeros(texts * slots, np.uint64)
    while len(text):
        seed = _mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53) / size
        point = _mix(seed ^ np.uint64(0xA0761D6478BD642F))
        level = below + 1 + ((point >> np.uint64(32)) % size.astype(np.uint64)).astype(np.int64)
        counts = level <= count
        slot = text * slots + ((point & np.uint64(0xFFFFFFFF)) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(earliest, slot[counts], time[counts])
        won = counts & (earliest[slot] == time)
        winner[slot[won]] = point[won]
        current, where = np.unique(text, return_inverse=True)
        latest = earliest.reshape(texts, slots)[current].max(axis=1)
        going = time < latest[where]
        text, count, below, size, seed, time = (x[going] for x in (text, count, below, size, seed, time))
    return winner.reshape(texts, slots)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band of slots; keys of different bands differ."""
    parts = signature.reshape(len(signature), BANDS, BAND_SLOTS)
    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), 1))
    for k in range(BAND_SLOTS):
        key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return key.view(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, same, bands)``: a digest of the word sequence, and the band keys."""
    def sign(batches):
        for batch in batches:
            column = batch.column("words")
            all_words, all_offsets = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy().astype(np.int64)
            start, same, bands = 0, [], []
            while start < len(batch):
                stop = int(np.searchsorted(all_offsets, all_offsets[start] + SLICE_WORDS))
                stop = min(max(stop, start + 1), len(batch))
                offsets = all_offsets[start:stop + 1]
                words, offsets = all_words[offsets[0]:offsets[-1]], offsets - offsets[0]
                same += [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest()
                         for a, b in zip(offsets[:-1], offsets[1:])]
                filled = np.diff(offsets) > 0
                if filled.any():
                    keys = band_keys(signatures(*shingle_counts(words, offsets), stop - start, BANDS * BAND_SLOTS))
                    bands += [k if ok else None for k, ok in zip(keys, filled)]
                else:
                    bands += [None] * (stop - start)
                start = stop
            yield pa.record_batch([batch.column("row"), batch.column("doc_id"), pa.array(same, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64()))], names=["row", "doc_id", "same", "bands"])

    words = F.transform(F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    return docs.select("row", F.col("doc_id").cast("long"), words.alias("words")).mapInArrow(
        sign, "row long, doc_id long, same binary, bands array<long>")


def overlap(a: Counter, b: Counter) -> float:
    """Sum of smaller counts over sum of larger ones."""
    if len(a) > len(b):
        a, b = b, a
    shared = sum(min(n, b[key]) for key, n in a.items() if key in b)
    return shared / (a.total() + b.total() - shared)


def shingles(text: str) -> Counter:
    words = text.lower().split()
    return Counter(zip(*(words[k:] for k in range(WIDTH)))) if len(words) >= WIDTH else Counter([tuple(words)])


def _alike(pairs: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``pairs`` whose texts, ``a`` and ``b``, are near duplicates."""
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        known = lru_cache(maxsize=64)(shingles)
        return pd.Series([overlap(known(x), known(y)) >= similarity for x, y in zip(a, b)], dtype=bool)

    side = lambda c: bodies.select(F.col("text_row").alias(c), F.col("text").alias(f"text_{c}"))
    return (pairs.join(side("b").hint("merge"), "b").join(side("a").hint("merge"), "a").where(alike("text_a", "text_b"))
            .drop("text_a", "text_b"))


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after joining those that ``links`` (``a``, ``b``) connect."""
    merged = linked_groups(links).withColumnRenamed("node", "class")
    return (classes.join(merged.hint("merge"), "class", "left")
            .select("text_row", F.coalesce("component", "class").alias("class")).checkpoint())


def _undecided(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``(key, text_row, class)`` of the band keys whose texts are in several classes."""
    placed = members.join(classes.hint("merge"), "text_row").select("key", "text_row", "class")
    several = (placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"))
               .where("low < high").select("key"))
    return placed.join(several.hint("merge"), "key", "left_semi")


def _centre_links(placed: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """Links between the least text of each band key and the key's other texts."""
    centre = placed.groupBy("key").agg(F.min("text_row").alias("a"))
    pairs = (placed.join(centre.hint("merge"), "key").where("text_row <> a")
             .select("a", F.col("text_row").alias("b")).distinct())
    return _alike(pairs, bodies, similarity)


def _in_blocks(placed: DataFrame, bodies: DataFrame) -> DataFrame:
    """The texts of ``placed`` dealt into groups of about ``BLOCK_BYTES`` each, to be compared within.

    The largest class of a key needs no comparison within itself. If the key's texts exceed one
    block, they are dealt into blocks of that class and blocks of the others, and every block of
    the others meets every block. Keys below that size share groups.
    """
    sized = placed.join(bodies.select("text_row", F.octet_length("text").alias("bytes")).hint("merge"), "text_row")
    keys = (sized.groupBy("key", "class").agg(F.sum("bytes").alias("bytes"))
            .groupBy("key").agg(F.sum("bytes").alias("bytes"), F.max(F.struct("bytes", "class")).alias("main"))
            .select("key", F.col("main.class").alias("main_class"), (F.col("bytes") > BLOCK_BYTES).alias("large"), "bytes",
                    F.ceil(F.col("main.bytes") / BLOCK_BYTES).alias("main_blocks"),
                    F.ceil((F.col("bytes") - F.col("main.bytes")) / BLOCK_BYTES).alias("other_blocks")).checkpoint())
    small = keys.where("not large").agg(F.sum("bytes")).first()[0] or 0
    main, blocks = F.col("class") == F.col("main_class"), F.col("main_blocks") + F.col("other_blocks")
    dealt = F.pmod(F.xxhash64("text_row"), F.when(main, F.col("main_blocks")).otherwise(F.col("other_blocks")))
    block = F.when(main, dealt).otherwise(dealt + F.col("main_blocks"))
    meets = F.sequence(F.when(main, F.col("main_blocks")).otherwise(F.lit(0)), blocks - 1)
    dealt = (placed.join(keys.hint("merge"), "key")
             .withColumn("block", F.when(F.col("large"), block).otherwise(F.lit(0)))
             .withColumn("met", F.explode(F.when(F.col("large"), meets).otherwise(F.array(F.lit(0).cast("long")))))
             .select(F.when(F.col("large"), F.col("key")).otherwise(F.pmod("key", F.lit(small // BLOCK_BYTES + 1))).alias("task"),
                     F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"),
                     "key", "text_row", "class", main.alias("main")))
    return dealt.join(bodies.hint("merge"), "text_row")


def block_links(texts: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Pairs of classes (``a``, ``b``) that near-duplicate texts of the same ``key`` connect.

    A pair that follows from earlier ones is left out, so there are fewer pairs than classes.
    """
    codes, known, joined = {}, {}, {}

    def least(name: int) -> int:
        while name in joined:
            name = joined[name]
        return name

    for row, text in zip(texts["text_row"], texts["text"]):
        if row not in known:
            counts = shingles(text)
            known[row] = (np.fromiter((codes.setdefault(s, len(codes)) for s in counts), np.int64, len(counts)),
                          np.fromiter(counts.values(), np.int64, len(counts)))
    of_one = np.zeros(len(codes), np.int64)
    for _, group in texts.groupby("key", sort=False):
        items = [known[row] for row in group["text_row"]]
        code, count = (np.concatenate(x) for x in zip(*items))
        starts = np.cumsum([0] + [len(c) for c, _ in items[:-1]])
        total = np.add.reduceat(count, starts)
        classes = group["class"].to_numpy()
        for k in np.flatnonzero(~group["main"].to_numpy()):
            of_one[items[k][0]] = items[k][1]
            shared = np.add.reduceat(np.minimum(of_one[code], count), starts)
            of_one[items[k][0]] = 0
            near = shared / (total + total[k] - shared) >= similarity
            first, *others = sorted({least(name) for name in classes[near].tolist()})
            joined.update(dict.fromkeys(others, first))
    return pd.DataFrame(joined.items(), columns=["a", "b"], dtype="int64")


def _classes(members: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """``(text_row, class)`` for every text of ``bodies``.

    ``members`` has ``(band, key, text_row)`` for the band keys that several texts share.
    """
    classes = bodies.select("text_row", F.col("text_row").alias("class"))
    classes = _merged(classes, _centre_links(members.where(F.col("band") < FIRST_BANDS), bodies, similarity))
    blocks = _in_blocks(_undecided(members, classes).checkpoint(), bodies)
    return _merged(classes, blocks.groupBy("task", "low", "high").applyInPandas(
        lambda texts: block_links(texts, similarity), "a long, b long"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, class_id, class_size, kept, row)`` for every row of ``docs``.

    A class holds the texts that near-duplicate links connect, directly or through others;
    words are compared in lower case. Texts with the same words always share a class, those
    without any word (NULL ones too) included. ``class_id`` is the largest ``doc_id`` of the
    class; that row is kept, and of rows that repeat the id, one. ``docs`` must come from
    files or a checkpoint, so that ``row`` is the same whenever it is read. Other columns
    are ignored.
    """
    scratch_root(docs.sparkSession)
    docs = numbered(docs).select("row", "doc_id", F.col("text").cast("string"))
    signed = _signed(docs).checkpoint()
    texts = (signed.groupBy("same").agg(F.min(F.struct("row", "bands")).alias("one"))
             .select("same", F.col("one.row").alias("text_row"), F.col("one.bands").alias("bands")).checkpoint())
    keys = texts.select("text_row", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key").checkpoint()
    members = keys.join(shared.hint("merge"), "key", "left_semi").checkpoint()
    involved = members.select(F.col("text_row").alias("row")).distinct()
    bodies = docs.join(involved.hint("merge"), "row", "left_semi").select(F.col("row").alias("text_row"), "text").checkpoint()
    classes = _classes(members, bodies, similarity)
    placed = (texts.drop("bands").join(classes.hint("merge"), "text_row", "left")
              .select("same", F.coalesce("class", "text_row").alias("class")).checkpoint())
    placed = signed.drop("bands").join(placed.hint("merge"), "same").select("row", "doc_id", "class").checkpoint()
    groups = (placed.groupBy("class").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                          F.count(F.lit(1)).alias("class_size")).checkpoint())
    return placed.join(groups.hint("merge"), "class").select(
        "doc_id", F.col("keep.doc_id").alias("class_id"), "class_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "row")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns."""
    kept = near_duplicates(docs, similarity).where("kept").select(F.col("row").alias("_row"))
    return (docs.withColumn("_row", F.monotonically_increasing_id())
            .join(kept.hint("merge"), "_row", "left_semi").drop("_row"))
