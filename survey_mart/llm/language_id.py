"""Identify the languages of texts that may mix several.

Learning counts character trigrams per language over all labelled texts. A word's
likelihood in a language follows from its trigrams; a document is a mixture of languages
whose shares expectation-maximisation estimates over its words. Starting from all
languages, the one with the least share is taken out as long as the likelihood falls by
less than a penalty that grows with the document, so a few odd words add no language.
"""

from __future__ import annotations

import math
import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_mart.llm.words import slices

BUCKETS = 1 << 16
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def word_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams around every letter, the start of each word among them, each word's text.

    Words are runs of letters in lower case; a trigram sees the word's edge as 0.
    """
    codes = [np.frombuffer((" " + t.lower() + " ").encode("utf-32-le", "surrogatepass"), "<u4") for t in texts]
    owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    code = np.concatenate(codes) if codes else np.empty(0, "<u4")
    letter = _letters()[code]
    code = np.where(letter, code, 0).astype(np.uint32)
    at = np.flatnonzero(letter)
    with np.errstate(over="ignore"):
        mixed = (code[at - 1] * np.uint32(0x9E3779B1) ^ code[at] * np.uint32(0x85EBCA77)
                 ^ code[at + 1] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    starts = np.flatnonzero(~letter[at - 1])
    return mixed >> np.uint32(16), starts, owner[at[starts]]


def learn(docs: DataFrame, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """The languages, and the log-likelihood of every trigram bucket in each (buckets x languages).

    Rows with a NULL ``lang`` or ``text`` are left out. What reaches the driver is bounded by
    the number of languages.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for part in slices(own):
                    total += np.bincount(word_trigrams(part)[0], minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                                   pa.array(total[seen])], names=["lang", "bucket", "n"])

    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = (labelled.mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    labels = counts["lang"].combine_chunks().dictionary_encode()
    langs = labels.dictionary.to_pylist()
    table = np.full((BUCKETS, len(langs)), smoothing)
    table[counts["bucket"].to_numpy(), labels.indices.to_numpy()] += counts["n"].to_numpy()
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32) if langs else table


def mixture(likelihood: np.ndarray, owner: np.ndarray, texts: int, rounds: int = 6) -> np.ndarray:
    """Language shares of each text (texts x languages) from its words' log-likelihoods."""
    langs = likelihood.shape[1]
    words = np.bincount(owner, minlength=texts)
    top = likelihood.max(axis=1, keepdims=True)
    relative = np.exp(likelihood - top)

    def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = allowed / np.maximum(allowed.sum(axis=1, keepdims=True), 1)
        for _ in range(rounds):
            belongs = share[owner] * relative
            belongs /= np.maximum(belongs.sum(axis=1, keepdims=True), 1e-30)
            share = np.stack([np.bincount(owner, belongs[:, k], texts) for k in range(langs)], axis=1)
            share /= np.maximum(words, 1)[:, None]
        total = np.log(np.maximum((share[owner] * relative).sum(axis=1), 1e-30))
        return share, np.bincount(owner, total, texts)

    allowed = np.ones((texts, langs))
    share, fitted = fit(allowed)
    penalty = 2 + np.log(np.maximum(words, 1))
    open_ = words > 0
    for _ in range(langs - 1):
        fewer = allowed.copy()
        fewer[np.arange(texts), np.where(allowed > 0, share, math.inf).argmin(axis=1)] = 0
        new_share, new_fitted = fit(fewer)
        open_ &= new_fitted > fitted - penalty
        share[open_], fitted[open_], allowed[open_] = new_share[open_], new_fitted[open_], fewer[open_]
        if not open_.any():
            break
    return share


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score``: the language with the largest share, and that share.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text when
    nothing was learnt. Only ``text`` is looked at; all other columns pass through.
    """
    langs, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table)
    schema = docs.drop("lang_pred", "score").schema.add("lang_pred", "string").add("score", "double")

    def predict(texts: list[str]) -> tuple[list[str], np.ndarray]:
        grams, starts, owner = word_trigrams(texts)
        if not len(starts) or not langs:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        words = np.add.reduceat(shared.value[grams], starts, axis=0)
        share = mixture(words, owner, len(texts))
        best = share.argmax(axis=1)
        known = np.bincount(owner, minlength=len(texts)) > 0
        return ([langs[k] if ok else UNKNOWN for k, ok in zip(best, known)],
                np.where(known, np.clip(share.max(axis=1), 0, 1), 0.0))

    def run(batches):
        for batch in batches:
            found = [predict(part) for part in slices([t or "" for t in batch.column("_text").to_pylist()])]
            batch = batch.drop_columns(["_text"])
            batch = batch.append_column("lang_pred", pa.array([x for f in found for x in f[0]], pa.string()))
            yield batch.append_column("score", pa.array([x for f in found for x in f[1]], pa.float64()))

    return docs.drop("lang_pred", "score").withColumn("_text", F.col("text").cast("string")).mapInArrow(run, schema)
