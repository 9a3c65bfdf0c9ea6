"""Scores of the class model against direct formulas, and its counts however texts are cut."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from survey_mart.llm import class_model


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(12)
    vocabulary = [f"{a}{b}" for a in ("the", "Über", "x1", "ran", "日本") for b in range(60)]
    rows = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(0, 90))), k % 5 == 0) for k in range(80)]
    rows += [(80, None, False), (81, "\t", True), (82, rows[1][1] * 30, False), (82, rows[1][1] * 30, False)]
    return spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")


def test_base_scores_follow_from_word_counts(docs):
    rows = docs.collect()
    counts = Counter(w for r in rows if not r.held_out for w in class_model.words(r.text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    found = class_model.score_documents(docs).collect()
    want = sorted((r.doc_id, len(tokens), sum(w in counts for w in tokens), round(sum(math.log10((counts[w] + 0.1) / total) for w in tokens), 6))
                  for r in rows for tokens in [class_model.words(r.text)])
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == want
    assert {r.train_tokens for r in found} == {counts.total()} and all(r.score < 0 for r in found)


def fit(docs, known, **settings):
    """The parts of a model of ``docs`` with that many known words, and every word's class and count."""
    counts = class_model.word_counts(docs.where("not held_out")).checkpoint()
    numbers, sizes = class_model.number_words(counts, known, endings=10)
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    texts = class_model.numbered(rows, numbers).checkpoint()
    model, others = class_model.learn(texts.where("not held_out"), numbers, sizes, **settings)
    placed = {word: (int(c), int(n)) for word, c, n in zip(numbers, model.places, model.counts)}
    return numbers, model, placed | {bytes(r["word"]): (r["class"], r["n"]) for r in others.collect()}


@pytest.mark.parametrize("known", [0, 40, 100_000])
def test_every_word_stands_in_its_likeliest_class(docs, monkeypatch, known):
    monkeypatch.setattr(class_model, "LEAST_GAIN", 0)
    numbers, model, placed = fit(docs, known, classes=5, frequent=20)
    near, counts = {}, Counter()
    for r in docs.where("not held_out").collect():
        tokens = [b"", *class_model.words(r.text)]
        counts.update(tokens[1:])
        for a, b in zip(tokens, tokens[1:]):
            near.setdefault(b, Counter())[int(model.groups[numbers[a]])] += 1
    assert {word: n for word, (_, n) in placed.items()} == counts
    gains = np.rint(1000 * (model.steps - model.sizes))
    gains[:, sorted(set(range(5)) - {c for c, _ in placed.values()})] = -1e6  # no word moves to an empty class
    assert {word: c for word, (c, _) in placed.items()} == {
        word: int(sum(n * gains[c] for c, n in own.items()).argmax()) for word, own in near.items()}


@pytest.mark.parametrize("known", [0, 40, 100_000])
def test_scores_follow_from_classes(docs, known):
    numbers, model, placed = fit(docs, known)
    steps, sizes = 10 ** model.steps, 10 ** model.sizes

    def chance(a, b):
        before = int(model.groups[numbers[a]])
        if b in placed:
            at, n = placed[b]
            return steps[before, at] * (n + 0.1) / sizes[at]
        return sum(steps[before] * 0.1 / sizes)

    # All words and one unseen word make up everything that can follow.
    assert sum(chance(b"", word) for word in [*placed, b"never seen"]) == pytest.approx(1)
    want = sorted((r.doc_id, round(sum(math.log10(chance(a, b)) for a, b in zip([b"", *tokens], tokens)), 5))
                  for r in docs.collect() for tokens in [class_model.words(r.text)])
    counts = class_model.word_counts(docs.where("not held_out")).checkpoint()
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    texts = class_model.numbered(rows, numbers).checkpoint()
    found = class_model.scores(texts, *class_model.learn(texts.where("not held_out"), numbers, model.counts)).collect()
    assert sorted((r.doc_id, round(r.log_counts + r.class_score, 5)) for r in found) == want
