"""Compress vectors into short codes, one codebook entry for each part of a vector.

Codebooks are refined in rounds: every part goes to its nearest entry, and an entry becomes
the mean of its parts. All arithmetic is on whole numbers, so results do not depend on how
the rows are partitioned. Distances to a few fixed pivots, computed once for each part, tell
by the triangle inequality how near an entry can be at best; only entries that may still
win are compared number by number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole numbers beyond this could make a squared distance exceed 64 bits.
LARGEST = 1 << 26

# Numbers that comparing one block of rows may hold at once.
BLOCK_NUMBERS = 8_000_000

# Entries with the least bounds, compared first; their distances rule out most others.
FIRST = 4


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``."""
    return np.stack([np.sqrt(np.square(a - row).sum(axis=1)) for row in b], axis=1) if len(b) else np.empty((len(a), 0))


def nearest(rows: np.ndarray, reach: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry (the lower of equal ones) and the squared distance to it.

    ``reach`` holds the distance of each row to each pivot.
    """
    found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    apart = _distance(entries, pivots)
    step = max(1, BLOCK_NUMBERS // entries.size) if entries.size else max(1, len(rows))
    for start in range(0, len(rows), step):
        part, near = rows[start:start + step], reach[start:start + step]
        bound = np.zeros((len(part), len(entries)))
        for pivot in range(len(pivots)):
            np.maximum(bound, np.abs(near[:, pivot, None] - apart[:, pivot]), out=bound)
        # Less a little, as the distances are rounded.
        bound = np.square(np.maximum(bound * (1 - 1e-9) - 1e-3, 0))
        few = min(FIRST, len(entries))
        first = np.argpartition(bound, few - 1, axis=1)[:, :few]
        best = np.square(part[:, None] - entries[first]).sum(axis=2).min(axis=1)
        row, entry = np.nonzero(bound <= best[:, None])
        exact = np.square(part[row] - entries[entry]).sum(axis=1)
        starts = np.searchsorted(row, np.arange(len(part)))
        least = np.minimum.reduceat(exact, starts)
        places = np.where(exact == least[row], np.arange(len(row)), len(row))
        found[0].append(entry[np.minimum.reduceat(places, starts)])
        found[1].append(least)
    return np.concatenate(found[0]), np.concatenate(found[1])


def _floats(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one array; shorter ones are filled up with 0."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * component) of every component."""
    scaled = np.floor(vectors * scale)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"vector components must stay below {LARGEST // scale}")
    return scaled.astype(np.int64)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
             pivots: int = 8) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` for every usable vector, and the codebooks.

    ``code`` holds one byte for each part, the number of its entry; ``error`` is the squared
    distance to these entries. The codebooks are an array of parts x entries x components.
    They start from the vectors with the smallest ids (ties: the smallest vector first).

    A vector that is NULL, or holds a NULL or non-finite component, is left out. Repeated
    rows count each. Vectors shorter than the longest, or not divisible into equal parts,
    are filled up with 0. With fewer vectors than ``entries`` the codebooks have that many
    entries, none for an empty table. Columns other than ``embedding``, ``vec_id`` and
    ``label`` are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so 1 to 256 entries")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    usable = vectors.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // parts)
    start = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    books = whole_numbers(_floats(start["embedding"], parts * width), scale).reshape(start.num_rows, parts, width).swapaxes(0, 1)
    fixed = books[:, ::max(1, books.shape[1] // pivots)][:, :pivots].copy()

    def prepare(batches):
        for batch in batches:
            rows = whole_numbers(_floats(batch.column("embedding"), parts * width), scale)
            cut = rows.reshape(batch.num_rows, parts, width)
            reach = np.stack([_distance(cut[:, p], fixed[p]) for p in range(parts)], axis=1)
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"),
                                   pa.array([r.tobytes() for r in rows.astype("<i4")], pa.binary()),
                                   pa.array([r.tobytes() for r in reach.astype("<f8")], pa.binary())],
                                  names=["vec_id", "label", "numbers", "reach"])

    kept = T.StructType([usable.schema["vec_id"], usable.schema["label"]])
    prepared = usable.mapInArrow(prepare, T.StructType(
        kept.fields + [T.StructField("numbers", T.BinaryType()), T.StructField("reach", T.BinaryType())])).checkpoint()

    def assigned(batch: pa.RecordBatch, books: np.ndarray):
        """For each part: its rows, their entries and squared distances."""
        load = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind)
        rows = load("numbers", "<i4").astype(np.int64).reshape(batch.num_rows, parts, width)
        reach = load("reach", "<f8").reshape(batch.num_rows, parts, -1)
        for p in range(parts):
            yield rows[:, p], *nearest(rows[:, p], reach[:, p], books[p], fixed[p])

    def refined(books: np.ndarray) -> np.ndarray:
        def sums(batches):
            total = np.zeros((*books.shape[:2], width + 1), np.int64)
            for batch in batches:
                for p, (rows, entry, _) in enumerate(assigned(batch, books)):
                    np.add.at(total[p], entry, np.column_stack([rows, np.ones(len(rows), np.int64)]))
            used = np.flatnonzero(total[..., -1])
            yield pa.record_batch([pa.array(used, pa.int32()), pa.array(list(total.reshape(-1, width + 1)[used]),
                                                                       pa.list_(pa.int64()))], names=["slot", "sums"])

        # One row for each component of each entry reaches the driver, whatever the number of vectors.
        found = (prepared.select("numbers", "reach").mapInArrow(sums, "slot int, sums array<long>")
                 .select("slot", F.posexplode("sums").alias("place", "value"))
                 .groupBy("slot", "place").agg(F.sum("value").alias("total")).toArrow())
        total = np.zeros((books.shape[0] * books.shape[1], width + 1), np.int64)
        total[found["slot"].to_numpy(), found["place"].to_numpy()] = found["total"].to_numpy()
        total = total.reshape(*books.shape[:2], width + 1)
        count = total[..., -1:]
        return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)

    def codes(batches):
        for batch in batches:
            found = [(entry, squared) for _, entry, squared in assigned(batch, books)]
            code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"),
                                   pa.array([c.tobytes() for c in code], pa.binary()),
                                   pa.array(sum(squared for _, squared in found), pa.int64())],
                                  names=["vec_id", "label", "code", "error"])

    if books.size:
        for _ in range(rounds):
            books = refined(books)
    return prepared.mapInArrow(codes, T.StructType(
        kept.fields + [T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])), books
