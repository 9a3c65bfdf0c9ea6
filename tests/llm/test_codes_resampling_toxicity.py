"""Vector compression, resampling and toxicity against plain Python on small tables, odd rows included."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from survey_mart.llm import jobs, resampling, toxicity, vector_codes


def compressed_plainly(vectors, parts, entries, rounds):
    """Codes and codebooks by comparing every part with every entry, in whole numbers of Python."""
    ids = sorted(vectors)
    width = len(vectors[ids[0]]) // parts
    cut = {i: [[math.floor(1024 * x) for x in vectors[i][p * width:(p + 1) * width]] for p in range(parts)] for i in ids}
    books = [[cut[i][p] for i in ids[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for i in ids:
                groups.setdefault(nearest(cut[i][p], books[p])[1], []).append(cut[i][p])
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else entry
                        for k, entry in enumerate(books[p])]
    return {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in ids}, books


@pytest.mark.parametrize("decimals", [0, 3])  # rounded components make many equal distances
def test_vector_codes_equal_plain_comparison(spark, decimals):
    rng = np.random.default_rng(3)
    vectors = {k: np.round(rng.normal(size=8), decimals).tolist() for k in range(400)}
    vectors[7] = vectors[3]
    rows = [(k, v, k % 3 or None) for k, v in vectors.items()]
    odd = [(900, None, 1), (901, [1.0, None] * 4, 1), (902, [math.nan] * 8, 1), (903, [math.inf] + [0.0] * 7, 2)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(5)
    coded, books = vector_codes.compress(frame, entries=16, rounds=3)
    found = {r.vec_id: r for r in coded.collect()}
    want, want_books = compressed_plainly(vectors, 4, 16, 3)
    assert books.tolist() == want_books and found.keys() == want.keys()
    for k, own in want.items():
        assert list(found[k].code) == [entry for _, entry in own] and found[k].error == sum(d for d, _ in own)


def test_vector_codes_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label string, code string, numbers int"
    frame = spark.createDataFrame([(1, [1.0, 2.0, 3.0], None, "clash", 1), (None, [1.0], "a", None, None), (1, [1.0, 2.0, 3.0], None, "clash", 1)], schema)
    coded, books = vector_codes.compress(frame)
    assert books.shape == (4, 3, 1) and [r.error for r in coded.collect()] == [0, 0, 0]
    coded, books = vector_codes.compress(frame.where("false"))
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(Exception, match="stay below"):
        vector_codes.compress(spark.createDataFrame([(1, [1e9], "a")], "vec_id long, embedding array<double>, label string"))


def features_plainly(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    vocabulary = ["river", "Stone", "it's", "NAÏVE", "x1", "日本", "a\tb", "İ", "w" * 90, "\U0001f600", "--", "Ünder", "7"]
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(60)]
    return made + [None, "", " ,\n ", made[0], made[0]]


@pytest.mark.parametrize("slice_bytes", [50, 2_000_000])  # the small one cuts nearly every text
def test_features_of_texts(texts, slice_bytes, monkeypatch):
    monkeypatch.setattr(resampling, "SLICE_BYTES", slice_bytes)
    found, single = Counter(), Counter()
    for owner, bucket, one in resampling.features([t and t.encode() for t in texts], 997):
        found.update(zip(owner.tolist(), bucket.tolist()))
        single.update(owner[one].tolist())
    want = Counter((k, zlib.crc32(f.encode()) % 997) for k, t in enumerate(texts) for f in features_plainly(t)[1])
    assert found == want
    assert single == Counter({k: n for k, t in enumerate(texts) if (n := len(features_plainly(t)[0]))})


def test_resampling_equals_plain_calculation(spark, texts):
    target = ["river stone river", "日本 7 7 7", None]
    rows = [(k, t, "clash", 5) for k, t in enumerate(texts)] + [(3, texts[3], "clash", 5), (None, texts[4], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text string, weight int").repartition(4)
    buckets = lambda t: [zlib.crc32(f.encode()) % 10_000 for f in features_plainly(t)[1]]
    own, wanted = Counter(b for r in rows for b in buckets(r[1])), Counter(b for t in target for b in buckets(t))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 10_000)
                                                / ((own[b] + 1) * (wanted.total() + 10_000))))
    want = []
    for doc_id, text, *_ in rows:
        found = buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((len(features_plainly(text)[0]), len(found), weight, score, doc_id))
    fit = sorted((w for w in want if w[0] >= 20), key=lambda w: (-w[3], w[4] is None, w[4]))
    gains = resampling.bucket_gains(resampling.bucket_counts(docs),
                                    resampling.bucket_counts(spark.createDataFrame([(t,) for t in target], "text string")))
    found = resampling.draw(resampling.weigh(docs, gains)).collect()
    assert Counter((r.n_words, r.n_features, r.weight, r.score, r.doc_id) for r in found) == Counter(want)
    drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(fit) // 4 + 1))
    assert [(r.score, r.doc_id) for r in drawn] == [(w[3], w[4]) for w in fit[:len(fit) // 4]]
    assert all(r._text in ("clash", None) for r in found)
    empty = docs.where("false")
    assert resampling.draw(resampling.weigh(empty, resampling.bucket_gains(resampling.bucket_counts(empty), gains * 0))).count() == 0


def kernel(a, b):
    """Similarity of two strings over all their subsequences of three characters, taken one by one."""
    def counted(s):
        s, out = f"\x01{s}\x02", Counter()
        for i, j, k in combinations(range(len(s)), 3):
            if k - i <= toxicity.SPAN:
                out[s[i], s[j], s[k]] += toxicity.DECAY ** (k - i - 2)
        return out
    x, y = counted(a), counted(b)
    return sum(v * y[u] for u, v in x.items())


def test_subsequences_give_the_string_kernel():
    strings = ["idiot", "id-iot", "xidiot", "river", "ab", "a", "ñandú"]
    owner, bucket, weight = toxicity.subsequences(strings)
    table = np.zeros((len(strings), 1 << toxicity.BITS))
    np.add.at(table, (owner, bucket), weight)
    ratio = [[(table[i] @ table[j]) ** 2 / ((table[i] @ table[i]) * (table[j] @ table[j])) for j in range(7)] for i in range(7)]
    want = [[kernel(a, b) ** 2 / (kernel(a, a) * kernel(b, b)) for b in strings] for a in strings]
    assert np.allclose(ratio, want)
    assert want[0][1] > 0.3 > want[0][3]


def test_toxicity_on_unseen_and_disguised_words(spark):
    # Made-up texts with harmless stand-ins for insults.
    rng = random.Random(9)
    bad = ["grumblefink", "snotwaddle", "dorkenstein"]
    plain = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 10))) for _ in range(800)]
    def text(toxic):
        made = [" ".join(rng.choices(plain, k=8)) + "." for _ in range(5)]
        made[rng.randrange(5)] += f" You {rng.choice(bad if toxic else plain)}!"
        return " ".join(made)
    rows = [(k, text(k % 4 == 0)) for k in range(400)]
    labels = [(k, int(k % 4 == 0)) for k in range(300)] + [(None, 1), (5, None)]
    odd = [(1000, None), (1001, ""), (1002, "?!"), (1003, "you dork-en-stein"), (1004, "s n o t w a d d l e"), (1005, "grumbxlefink"),
           (1006, plain[0] * 3000), (1007, "x" * 40 + "grumblefink" + "y" * 40)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string").selectExpr("*", "'clash' _text", "'old' score")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert len(found) == len(rows + odd) and all(r._text == "clash" and 0 <= r.score <= 1 for r in found.values())
    right = [(found[k].score >= 0.7) == (k % 4 == 0) for k in range(300, 400)]
    assert sum(right) >= 97
    assert max(found[k].score for k in (1000, 1001, 1002)) < 0.1
    assert min(found[k].score for k in (1003, 1004)) > 0.7 and found[1006].score < 0.1
    assert found[1005].score > 0.3  # one strange letter inside leaves it far above clean words
    assert toxicity.learn(docs, labels.where("toxic = 0")) is None and toxicity.learn(docs.where("false"), labels) is None
    assert {r.score for r in toxicity.score(docs, None).collect()} == {0.0}
    assert toxicity.score(docs.where("false"), model).count() == 0


def test_compressed_vectors_job_adds_up_labels_and_codebooks(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    kept = [r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    want, books = compressed_plainly({r.vec_id: r.embedding for r in kept}, 4, 256, 4)
    error = {i: sum(d for d, _ in own) for i, own in want.items()}
    by_label = Counter()
    for r in kept:
        by_label[r.label] += error[r.vec_id]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = jobs.compressed_vectors(spark, odd).collect()
    assert sorted(map(tuple, found)) == sorted(
        (r.vec_id, "".join(f"{k:02x}" for _, k in want[r.vec_id]), error[r.vec_id], by_label[r.label], digest) for r in kept)
