"""The text operators on small tables that the tests build, odd rows included."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from survey_mart.llm import (chat, class_model, encoding, exact_dedup, jobs, language_id, main_text, near_dedup, packing,
                             token_counts, top_k)

WORDS = ["river", "Stone", "it's", "naïve", "x1,", "blue.", "<|endoftext|>", "日本", "a\tb", "\U0001f600"]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(40)]
    texts += [None, "", " \n ", texts[0], texts[0].upper(), " ".join(rng.choices(WORDS, k=4000))]
    rows = [(k, t, None, "clash") for k, t in enumerate(texts)]
    rows += [(None, "no id", "en", None), rows[1], rows[1]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string").coalesce(2)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_packing_places_every_token_once(docs, empty, tokenizer):
    rows = packing.pack(packing.token_pieces(docs, tokenizer_file(), 256), 256).collect()
    assert sum(r.length for r in rows) == sum(
        len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 256) + 1
    assert packing.pack(packing.token_pieces(empty, tokenizer_file())).count() == 0


def test_local_search_empties_a_sequence():
    lengths = np.array([6, 6, 4, 4, 5, 5])
    packed = packing.improve([[0], [1], [2, 4], [3, 5]], lengths, 10)
    assert len(packed) == 3 and sorted(sum(packed, [])) == list(range(6))
    assert all(lengths[b].sum() <= 10 for b in packed)


def test_encoding_equals_the_tokenizer_whatever_the_parts(docs, empty, tokenizer):
    want = Counter()
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    for part_chars in (37, 32_768):
        found = encoding.encode_documents(docs, tokenizer_file(), part_chars).collect()
        assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.decoded) for r in found) == want
    assert encoding.encode_documents(empty, tokenizer_file()).count() == 0


def test_token_counts_equal_the_tokenizer(docs, empty, tokenizer):
    found = token_counts.count_tokens(docs, tokenizer_file(), 100).collect()
    want = Counter((r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids))
                   for r in docs.collect())
    assert Counter(tuple(r) for r in found) == want
    assert token_counts.count_tokens(empty, tokenizer_file()).count() == 0


@pytest.mark.parametrize("block", [5, 16_384])
def test_exact_duplicates(docs, empty, block):
    key = lambda text: hashlib.sha256((text or "").encode().lower()).hexdigest()
    groups = {}
    for r in docs.collect():
        groups.setdefault(key(r.text), []).append(r.doc_id)
    rows = exact_dedup.exact_duplicates(docs, block).collect()
    assert len(rows) == docs.count() and sum(r.kept for r in rows) == len(groups)
    for r in rows:
        own = groups[r.text_sha256]
        assert r.group_size == len(own) and r.keep_id == max((i for i in own if i is not None), default=None)
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_near_duplicates_find_edited_copies_only(spark, empty):
    rng = random.Random(5)
    text = lambda: [f"w{rng.randrange(5000)}" for _ in range(200)]
    base, other = text(), text()
    edited = base[:100] + ["changed"] + base[101:]
    half = base[:100] + text()[:100]
    rows = [(1, base), (2, edited), (3, other), (4, half), (5, base), (6, [])]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in rows] + [(7, None)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(frame).collect()}
    assert found == {1: 5, 2: 5, 5: 5, 3: 3, 4: 4, 6: 7, 7: 7}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_lose_no_link_in_a_group_of_mostly_unlike_copies(spark, monkeypatch):
    rng = random.Random(8)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for k in range(160):
        words = list(base)
        for n in range(1 + k % 4):
            words[rng.randrange(150)] = f"edit{k}x{n}"
        texts.append(" ".join(words))
    counts = [near_dedup.shingles(t) for t in texts]
    want = list(range(160))
    for a in range(160):
        for b in range(a):
            if want[a] != want[b] and near_dedup.overlap(counts[a], counts[b]) >= 0.8:
                want = [max(want[a], want[b]) if c in (want[a], want[b]) else c for c in want]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block_bytes in (1 << 20, 20_000):
        monkeypatch.setattr(near_dedup, "BLOCK_BYTES", block_bytes)
        found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(frame).collect()}
        assert [found[k] for k in range(160)] == want
    assert 10 < len(set(want)) < 150


def test_signatures_estimate_multiset_overlap():
    rng = np.random.default_rng(1)
    names = rng.integers(0, 2**63, 60).astype(np.uint64)
    a, b = rng.integers(1, 9, 60), rng.integers(1, 9, 60)
    text = np.repeat([0, 1], 60)
    found = near_dedup.signatures(text, np.tile(names, 2), np.concatenate([a, b]), 2, 4000)
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((found[0] == found[1]).mean() - want) < 0.04


def test_language_mixtures(spark, empty):
    english = "the quick brown fox jumps over the lazy dog and then runs through the woods"
    german = "der schnelle braune fuchs springt über den faulen hund und läuft durch die wälder"
    model = language_id.learn(spark.createDataFrame([(english, "en"), (german, "de"), (None, "fr"), ("x", None)],
                                                    "text string, lang string"))
    rows = [(0, "the dog runs"), (1, "der hund läuft"), (2, None), (3, "123 !"), (4, f"{german} {german} the dog")]
    found = language_id.identify(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in sorted(found)] == ["en", "de", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in found)
    assert language_id.identify(empty, language_id.learn(empty)).count() == 0


def test_documents_without_labels_stay_if_they_have_a_letter(spark):
    rows = [(0, "the dog runs", None), (1, "日本", None), (2, "123 !", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in jobs.in_known_language(spark, docs).collect()) == [0, 1]


def class_parts(frame, known=100_000):
    """A model of four classes, and every word of ``frame`` with its count and class."""
    numbers, counts = class_model.number_words(class_model.word_counts(frame).checkpoint(), known)
    texts = class_model.numbered(frame.withColumn("row", F.monotonically_increasing_id()), numbers).checkpoint()
    model, others = class_model.learn(texts, numbers, counts, classes=4)
    found = [{"word": word, "n": int(n), "class": int(c)} for word, n, c in zip(numbers, counts, model.places)]
    return model, found + [r.asDict() for r in others.collect()]


def test_class_model_sums_to_one_and_beats_single_words(spark):
    rng = random.Random(2)
    line = lambda: " ".join(rng.choice(kind) for _ in range(30) for kind in ("abcdefgh", "stuvwxyz"))
    frame = spark.createDataFrame([(k, line() if k else None, k % 5 == 0) for k in range(60)],
                                  "doc_id long, text string, held_out boolean")
    rows = class_model.score_documents(frame).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == 60 and sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)
    model, _ = class_parts(frame)
    assert np.allclose((10 ** model.steps).sum(axis=1), 1)


def test_class_model_learns_words_beyond_the_frequent_ones_from_their_neighbours(spark):
    # Two kinds of words take turns; their endings do not tell them apart, and all are about as frequent.
    rng = random.Random(4)
    line = lambda: " ".join(f"{kind}{rng.randrange(1500):04}" for _ in range(100) for kind in "ab")
    frame = spark.createDataFrame([(k, line(), k % 10 == 0) for k in range(600)], "doc_id long, text string, held_out boolean")
    held = [r for r in class_model.score_documents(frame).collect() if r.held_out]
    assert sum(r.score - r.base_score for r in held) > 0.25 * sum(r.n_tokens for r in held)
    texts = frame.where("not held_out")
    _, found = class_parts(texts, known=2_000)
    assert Counter({bytes(r["word"]): r["n"] for r in found}) == Counter(
        w for r in texts.collect() for w in class_model.words(r.text))
    kinds = Counter((r["class"], bytes(r["word"])[:1]) for r in found if r["word"])
    assert sum(max(kinds[c, b"a"], kinds[c, b"b"]) for c in range(4)) > 0.97 * len(found)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {k: rng.integers(-3, 4, 6).astype(float) for k in range(300)}
    rows = [(k, v.tolist()) for k, v in vectors.items()] + [(900, None), (901, [1.0, None]), (902, [math.nan]), (None, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k.top_k(top_k.integer_vectors(frame), k=5, row_block=100, query_block=2).collect()
    for query in (0, 100, 200):
        want = sorted((-int((np.floor(1024 * v) * np.floor(1024 * vectors[query])).sum()), k)
                      for k, v in vectors.items() if k != query)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == want


def test_main_text(spark):
    # Made-up pages.
    noise = "<nav><a href=/>Home</a></nav>"
    page = lambda body: f"<html><head><title>T</title></head><body>{noise}{body}<footer>(c) us</footer></body></html>"
    story = "<h1>Title &amp; more</h1><p>One  long\nsentence, <b>with</b> parts, stands here.<p>And another one, as long, here."
    pages = spark.createDataFrame([(k, page(f"<article>{story * (1 + k % 3)}</article>")) for k in range(30)] + [(30, None)],
                                  "page_id long, html string").selectExpr("page_id", "'u' url", "html")
    trees = main_text.learn(pages)
    found = {r.page_id: r.text for r in main_text.main_texts(pages, trees).collect()}
    assert found[0] == "Title & more One long sentence, with parts, stands here. And another one, as long, here."
    assert found[30] == ""
    inside = story + "<div class=comments><p>Nice, thanks.</p></div><form>Mail</form>"
    assert main_text.extract(page(f"<article>{inside}</article>"), trees) == found[0]
    for start in ("<form id=f>", "<form id=f><input name=q><button>Go</button>"):  # around the article, or left open before it
        for end in ("</form>", ""):
            assert main_text.extract(page(f"{start}<article>{story}</article>{end}"), trees) == found[0]
            assert found[0] in main_text.extract(page(f"{start}<div>{story * 3}</div>{end}"), trees)


def test_chat_roles(spark):
    # Made-up conversations.
    rows = [(c, t, role, text) for c in range(20) for t, (role, text) in enumerate(
        [("user", "What is this?"), ("assistant", "A long answer that explains what it is. " * 5), ("user", "Why so?")])]
    rows += [(90, 0, None, "User: hello?\nBot: hi\nthere"), (91, 0, "human", "Hm?"), (91, 1, None, "An answer follows. " * 9),
             (92, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn, r.part): (r.role, r.text) for r in chat.rendered_turns(turns, chat.learn(turns)).collect()}
    assert found[90, 0, 0] == ("user", "<|user|>\nhello?\n<|end|>\n")
    assert found[90, 0, 1] == ("assistant", "<|assistant|>\nhi\nthere\n<|end|>\n")
    assert found[91, 1, 0][0] == "assistant" and (92, None, 0) in found
    assert len(found) == len(rows) + 1


def test_chat_roles_across_cuts_are_those_of_the_whole_conversation(spark):
    # Made-up conversations of equal lines, so that only the turns before tell who speaks at the end.
    speaker = lambda c, t: ("user", "assistant")[(c + t) % 2]
    ends = {0: 1003, 1: 1003, 2: 2002, 3: 2002}
    rows = [(c, t, speaker(c, t) if t % 1000 > 5 or t < 5 else None, "Go on.") for c, end in ends.items() for t in range(end)]
    rows += [(None, None, speaker(0, t), "Go on.") for t in range(4100)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.rendered_turns(turns, chat.learn(turns.where("turn is not null"))).collect()
    assert len(found) == len(rows)
    assert all(r.role == speaker(r.conv_id, r.turn) for r in found if r.conv_id is not None)
