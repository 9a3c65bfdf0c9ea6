"""Pack documents into as few token sequences of a fixed length as possible.

Every document becomes its token ids and one closing id. Only a document longer than
a sequence is cut, into full pieces and a rest. Pieces are dealt at random into groups
small enough for one task, and each group is packed on its own: a best-fit placement,
then a local search that empties the least full sequences by moving pieces out of them
or by exchanging one or two of their pieces for a smaller one elsewhere. A group wastes
less than about one sequence, so the group size sets how near the whole is to the
least possible number.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from survey_mart.llm.words import ID_BYTES, WordEncoder, share_tokenizer

PIECE = "doc_id long, piece int, start long, length long, ids binary"
ARROW_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                         ("length", pa.int64()), ("ids", pa.binary())])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's ids, cut only above ``capacity``.

    A NULL text counts as empty and gives one piece that holds ``end_id`` alone. Repeated
    rows and rows without a ``doc_id`` each give their own pieces; other columns are ignored.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    end, step = end_id.to_bytes(ID_BYTES, "little"), capacity * ID_BYTES

    def cut(batches):
        encoder = WordEncoder.of_worker(shared)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = [(doc_id, at // step, at // ID_BYTES, ids[at:at + step])
                    for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                           (ids + end for ids in encoder.encode(texts)))
                    for at in range(0, len(ids), step)]
            doc_ids, pieces, starts, ids = zip(*rows) if rows else ([], [], [], [])
            yield pa.record_batch([doc_ids, pieces, starts, [len(x) // ID_BYTES for x in ids], ids],
                                  schema=ARROW_PIECE)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Place pieces, longest first, each where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some sequence has exactly r tokens of room
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            found = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, found = capacity, len(bins)
            bins.append([])
        bins[found].append(item)
        left = room - size
        if left:
            by_room.setdefault(left, []).append(found)
            rooms |= 1 << left
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty underfull sequences by exchanges that raise the sum of squared fills.

    The least full sequence gives: it moves a piece out, or swaps one or two of its pieces
    for a smaller one of a fuller sequence, taking the exchange that shifts most tokens.
    Passes repeat until one empties no sequence or the least possible number is reached.
    """
    least = math.ceil(int(lengths.sum()) / capacity)
    fill = np.array([lengths[b].sum() for b in bins], dtype=np.int64)
    home = np.empty(len(lengths), dtype=np.int64)
    for k, b in enumerate(bins):
        home[b] = k
    emptied = True
    while emptied and np.count_nonzero(fill) > least:
        emptied = False
        for giver in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[giver] < capacity:
                others = np.flatnonzero((fill < capacity) & (fill >= fill[giver]) & (fill > 0))
                others = others[others != giver]
                if not len(others):
                    break
                own = np.flatnonzero(home == giver)
                room = capacity - fill[others]
                taken = np.flatnonzero(np.isin(home, others))
                taken_room = capacity - fill[home[taken]]
                # Sets of one or two own pieces, by total length.
                offers = {int(lengths[a]): (a,) for a in own}
                for i, a in enumerate(own):
                    for b in own[i + 1:]:
                        offers.setdefault(int(lengths[a] + lengths[b]), (a, b))
                best = (0, None, None, None)
                for total, pieces in offers.items():
                    if len(pieces) == 1 and (room >= total).any():
                        # A move; the fullest sequence with room takes the piece.
                        to = others[np.argmin(np.where(room >= total, room, capacity + 1))]
                        if total > best[0]:
                            best = (total, pieces, None, int(to))
                    gain = total - lengths[taken]
                    gain = np.where((gain > 0) & (gain <= taken_room), gain, 0)
                    if len(gain) and gain.max() > best[0]:
                        k = int(gain.argmax())
                        best = (int(gain[k]), pieces, int(taken[k]), int(home[taken[k]]))
                shift, pieces, back, to = best
                if not shift:
                    break
                home[list(pieces)] = to
                if back is not None:
                    home[back] = giver
                fill[to] += shift
                fill[giver] -= shift
            if fill[giver] == 0:
                emptied = True
                if np.count_nonzero(fill) <= least:
                    break
    packed: dict[int, list[int]] = {}
    for item, k in enumerate(home.tolist()):
        packed.setdefault(k, []).append(item)
    return list(packed.values())


def pack(pieces: DataFrame, capacity: int = 2048, groups: int = 1) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    The pieces of a sequence lie one after another from offset 0 without gaps. All other
    columns pass through; equal rows are placed separately.
    """
    width = max(1, groups)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(width)))

    def place(key, table):
        lengths = table.column("length").to_numpy().astype(np.int64)
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for number, members in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
            sequence[members] = (key[0].as_py() << 32) + number
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        return (table.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return dealt.groupBy("_group").applyInArrow(place, schema)


def group_count(docs: DataFrame, capacity: int = 2048, group_pieces: int = 20_000) -> int:
    """Groups so that each gets about ``group_pieces`` pieces, from the texts' total length."""
    size = docs.agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("chars")).first()
    return math.ceil((size["n"] + (size["chars"] or 0) / capacity) / group_pieces) or 1
