"""Encode texts to token ids and decode them again, long texts in parallel parts.

A long text is cut into parts of equal length, wherever the cuts fall, and the parts are
encoded as rows of their own, so that one long document does not hold up a task. The
parts' ids are then joined as a tree, neighbours first. Only tokens near a join can differ
from those of the whole text. A window around the join is encoded again and grown until it
ends, on either side, in a token that the part has at the same place with the same id; from
there on the part's own ids hold, because a byte-pair encoding is valid exactly when every
two neighbouring tokens are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from survey_mart.llm.words import ID_BYTES, WordEncoder, share_tokenizer

ENCODED = "doc_id long, ids binary, decoded string"
ARROW_ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])

# Characters next to a join that a matching token must keep away from: more than any
# special token or contraction has, as these are recognised before byte pairs merge.
GUARD = 24


class Part(NamedTuple):
    """A stretch of text with its tokens' ids and places (character offsets, ends exclusive)."""

    text: str
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def encode_part(tokenizer: Tokenizer, text: str) -> Part:
    found = tokenizer.encode(text, add_special_tokens=False)
    places = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)
    return Part(text, np.array(found.ids, dtype="<u4"), places[:, 0], places[:, 1])


def _meeting(a: Part, i: int, b: Part, j: int, keep_left: bool) -> tuple[int, int] | None:
    """The first tokens, from ``a[i:]`` and ``b[j:]``, that agree in place and id.

    Several tokens can share one character; only the last of them (the first, when the
    right side is kept) ends cleanly there, so only that one may match.
    """
    def clean(part: Part) -> np.ndarray:
        apart = part.starts[1:] >= part.ends[:-1]
        return np.append(apart, True) if keep_left else np.append(True, apart)

    keys = {(s, e, t): k for k, (s, e, t, ok) in
            enumerate(zip(b.starts.tolist(), b.ends.tolist(), b.ids.tolist(), clean(b))) if ok and k >= j}
    for k, ok in enumerate(clean(a)):
        key = (int(a.starts[k]), int(a.ends[k]), int(a.ids[k]))
        if k >= i and ok and key in keys:
            return k, keys[key]
    return None


def _slice(part: Part, low: int, high: int, shift: int = 0) -> Part:
    return Part("", part.ids[low:high], part.starts[low:high] + shift, part.ends[low:high] + shift)


def join(tokenizer: Tokenizer, left: Part, right: Part, reach: int = 64) -> Part:
    """The tokens of ``left.text + right.text``, encoding again only around the join."""
    text, cut = left.text + right.text, len(left.text)
    while True:
        first = int(np.searchsorted(left.starts, cut - reach))
        first = first if cut > reach and first < len(left.ids) else 0
        last = int(np.searchsorted(right.ends, reach, side="right"))
        last = last if len(right.text) > reach and last > 0 else len(right.ids)
        low = int(left.starts[first]) if first else 0
        high = cut + int(right.ends[last - 1]) if last < len(right.ids) else len(text)
        window = encode_part(tokenizer, text[low:high])
        window = _slice(window, 0, len(window.ids), low)
        before = after = None
        if low:
            near = int(np.searchsorted(left.ends, cut - GUARD, side="right"))
            before = _meeting(_slice(left, first, near), 0, window, 0, True) if near > first else None
        if high < len(text):
            far = int(np.searchsorted(right.starts, GUARD))
            # The window's own last token stands at an end that the text does not have.
            inner = _slice(window, 0, len(window.ids) - 1)
            after = _meeting(_slice(right, far, last, cut), 0, inner, 0, False) if far < last else None
        if (low == 0 or before) and (high == len(text) or after):
            keep, start = (first + before[0] + 1, before[1] + 1) if low else (0, 0)
            stop, rest = (after[1], far + after[0]) if high < len(text) else (len(window.ids), len(right.ids))
            tokens = (_slice(left, 0, keep), _slice(window, start, stop), _slice(right, rest, len(right.ids), cut))
            return Part(text, *(np.concatenate(x) for x in list(zip(*tokens))[1:]))
        reach *= 2


def join_all(tokenizer: Tokenizer, parts: list[Part]) -> Part:
    """Join neighbours, then the results, until one part is left."""
    while len(parts) > 1:
        pairs = [join(tokenizer, a, b) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[2 * len(pairs):]
    return parts[0]


def decode(tokenizer: Tokenizer, ids: list[bytes]) -> list[str]:
    return tokenizer.decode_batch([np.frombuffer(x, "<u4").tolist() for x in ids], skip_special_tokens=False)


def encode_documents(docs: DataFrame, tokenizer: str, part_chars: int = 32_768) -> DataFrame:
    """``(doc_id, ids, decoded)``: each text's ids and the text decoded from them.

    ``ids`` holds little-endian unsigned 32-bit integers. A NULL text counts as empty: no
    ids, empty text. Repeated rows are returned each; other columns are ignored.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def whole(batches):
        encoder = WordEncoder.of_worker(shared)
        for batch in batches:
            doc_ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for at in range(0, len(texts), 500):
                ids = list(encoder.encode(texts[at:at + 500]))
                yield pa.record_batch([doc_ids.slice(at, 500), ids, decode(encoder.tokenizer, ids)],
                                      schema=ARROW_ENCODED)

    def parts(batches):
        tokenizer = WordEncoder.of_worker(shared).tokenizer
        for batch in batches:
            found = [encode_part(tokenizer, t) for t in batch.column("part").to_pylist()]
            for name, values in (("ids", [p.ids for p in found]), ("starts", [p.starts for p in found]),
                                 ("ends", [p.ends for p in found])):
                batch = batch.append_column(name, pa.array([v.astype("<u4").tobytes() for v in values], pa.binary()))
            yield batch

    def joined(key, table):
        tokenizer = WordEncoder.of_worker(shared).tokenizer
        # Equal rows share a group: every part then comes once for each of them.
        rows = sorted(table.select(["number", "part", "ids", "starts", "ends"]).to_pylist(), key=lambda r: r["number"])
        copies = sum(r["number"] == 0 for r in rows)
        read = lambda r, name: np.frombuffer(r[name], "<u4").astype(np.int64)
        tokens = join_all(tokenizer, [Part(r["part"], np.frombuffer(r["ids"], "<u4"), read(r, "starts"), read(r, "ends"))
                                      for r in rows[::copies]])
        ids = tokens.ids.astype("<u4").tobytes()
        return pa.table([[key[0].as_py()] * copies, [ids] * copies, decode(tokenizer, [ids]) * copies],
                        schema=ARROW_ENCODED)

    size = F.length("text")
    cut = (docs.where(size > part_chars)
           .select("doc_id", F.sha2("text", 256).alias("text_key"), "text",
                   F.explode(F.sequence(F.lit(0), F.floor((size - 1) / part_chars).cast("int"))).alias("number"))
           .select("doc_id", "text_key", "number",
                   F.expr(f"substring(text, number * {part_chars} + 1, {part_chars})").alias("part"))
           # Deal the parts out, so that those of one text are encoded side by side.
           .repartition("doc_id", "number"))
    found = cut.mapInArrow(parts, "doc_id long, text_key string, number int, part string, "
                                  "ids binary, starts binary, ends binary")
    long = found.groupBy("doc_id", "text_key").applyInArrow(joined, ENCODED)
    return docs.where(size <= part_chars).mapInArrow(whole, ENCODED).unionByName(long)
