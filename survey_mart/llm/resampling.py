"""Draw the documents that most resemble a target collection.

Single words and pairs of neighbouring words are the features of a text. Each falls into a
bucket by its checksum, and a bucket's gain compares how common it is in the target and in
the collection itself. A document's weight is its features' mean gain; random noise with a
Gumbel distribution on top of it turns "take the highest" into a draw by importance.
"""

from __future__ import annotations

import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bytes of text worked on at once; longer texts are cut between words.
SLICE_BYTES = 2_000_000

# Features longer than this are rare, and a table of them would have few rows.
LONG_FEATURE = 64

# What each byte of a text becomes: capitals small, all but letters, digits and non-ASCII a blank.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def checksums(buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each stretch of ``buffer``.

    Stretches of equal length form one table of bytes, whose columns update all their
    checksums together.
    """
    out = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for own in np.split(order, cuts):
        length = int(lengths[own[0]]) if len(own) else 0
        if length > LONG_FEATURE:
            out[own] = [zlib.crc32(buffer[s:s + length]) for s in starts[own]]
            continue
        columns = buffer[np.add.outer(np.arange(length), starts[own])]
        crc = np.full(len(own), 0xFFFFFFFF, np.uint32)
        for column in columns:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[own] = crc ^ np.uint32(0xFFFFFFFF)
    return out


def _passages(texts: list[bytes | None]):
    """``(text's number, words, continued)`` for every stretch of text; a continued one repeats the word before it."""
    for number, text in enumerate(texts):
        plain, start, before = (text or b"").translate(PLAIN), 0, []
        while start < len(plain):
            end = len(plain) if len(plain) - start <= SLICE_BYTES else plain.find(b" ", start + SLICE_BYTES)
            end = len(plain) if end < 0 else end
            words = before + plain[start:end].split()
            if words:
                yield number, words, bool(before)
            before, start = words[-1:], end


def features(texts: list[bytes | None], buckets: int):
    """Yield ``(owner, bucket, single)`` arrays of all features: their text's number, bucket, whether one word.

    Every distinct feature of a slice gets its checksum once.
    """
    def found(passages: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = list(chain.from_iterable(w for _, w, _ in passages))
        counts = np.array([len(w) for _, w, _ in passages])
        owner = np.repeat([number for number, _, _ in passages], counts)
        known = {word: k for k, word in enumerate(dict.fromkeys(words))}
        word = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        buffer = np.frombuffer(b" ".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths + 1) - lengths - 1
        first = np.cumsum(counts) - counts
        single, paired = np.ones(len(words), bool), np.ones(len(words), bool)
        single[first[[continued for _, _, continued in passages]]] = False
        paired[first + counts - 1] = False
        single, paired = np.flatnonzero(single), np.flatnonzero(paired)
        out = []
        for at, name, end in ((single, word[single], single),
                              (paired, word[paired] * len(known) + word[(paired + 1) % len(words)], paired + 1)):
            _, example, inverse = np.unique(name, return_index=True, return_inverse=True)
            begin, last = starts[at[example]], end[example]
            crc = checksums(buffer, begin, starts[last] + lengths[last] - begin)
            out.append((crc % np.uint32(buckets)).astype(np.int64)[inverse])
        return (np.concatenate([owner[single], owner[paired]]), np.concatenate(out),
                np.repeat([True, False], [len(single), len(paired)]))

    held, size = [], 0
    for passage in _passages(texts):
        held.append(passage)
        size += sum(map(len, passage[1])) + len(passage[1])
        if size >= SLICE_BYTES:
            yield found(held)
            held, size = [], 0
    if held:
        yield found(held)


def bucket_counts(texts: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket. NULL texts have none."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket, _ in features(batch.column("text").to_pylist(), buckets):
                total += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen, pa.int32()), pa.array(total[seen])], names=["bucket", "n"])

    found = (texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket int, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 x the log-ratio of each bucket's share in the target to that in the collection, rounded down."""
    ahead = (target + 1.0) * (own.sum() + float(len(own)))
    behind = (own + 1.0) * (target.sum() + float(len(target)))
    return np.floor(1000 * np.log(ahead / behind)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the features' mean gain rounded down.

    A text without words, NULL ones among them, has weight 0. Repeated rows are weighed
    each; all other columns pass through, earlier ones of the new names are replaced.
    """
    rest = docs.drop("n_words", "n_features", "weight")
    schema = rest.schema.add("n_words", "long").add("n_features", "long").add("weight", "long")
    hidden = "_text"
    while hidden in rest.columns:
        hidden += "_"

    def run(batches):
        for batch in batches:
            size = batch.num_rows
            single, every, gain = (np.zeros(size, np.int64) for _ in range(3))
            for owner, bucket, one in features(batch.column(hidden).to_pylist(), len(gains)):
                single += np.bincount(owner[one], minlength=size)
                every += np.bincount(owner, minlength=size)
                gain += np.bincount(owner, gains[bucket], size).astype(np.int64)
            batch = batch.drop_columns([hidden])
            for name, values in (("n_words", single), ("n_features", every), ("weight", gain // np.maximum(every, 1))):
                batch = batch.append_column(name, pa.array(values))
            yield batch

    return rest.withColumn(hidden, F.col("text").cast("binary")).mapInArrow(run, schema)


def draw(weighted: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Add ``score`` and ``rank``: the drawn rows' places, 1 for the highest score, NULL for the others.

    Takes ``percent`` of the rows with at least ``least_words`` words, the highest scores
    first, equal ones by smaller ``doc_id`` (NULL last). The same seed gives the same draw.
    The rows are stored once, so leave out columns that are not needed, such as the text.
    """
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighted.drop("score", "rank").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).checkpoint()
    fit = F.col("n_words") >= least_words
    # Gains and noise are logarithms, so there are at most some 100,000 different scores.
    sizes = scored.where(fit).groupBy("score").agg(F.count(F.lit(1)).alias("n")).toArrow()
    score, n = sizes["score"].to_numpy(), sizes["n"].to_numpy()
    order = np.argsort(-score)
    before = np.cumsum(n[order]) - n[order]
    wanted = int(n.sum()) * percent // 100
    reached = order[before < wanted]
    places = scored.sparkSession.createDataFrame(
        pa.table({"_score": pa.array(score[reached], pa.int64()), "_before": pa.array(before[:len(reached)], pa.int64())}))
    drawn = scored.withColumn("_fit", fit).join(
        F.broadcast(places), F.col("_fit") & (F.col("score") == F.col("_score")), "left")
    within = Window.partitionBy("_fit", "score").orderBy(F.asc_nulls_last("doc_id"))
    rank = F.col("_before") + F.row_number().over(within)
    return drawn.withColumn("rank", F.when(rank <= wanted, rank)).select(*scored.columns, "rank")
