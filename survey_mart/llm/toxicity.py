"""Score texts for toxicity with a support vector machine over subsequences of characters.

Two words are alike if they share many subsequences of three characters, each counting less
the more other characters lie between; so ``idi-ot`` and ``idxiot`` stay close to the insult
they hide. The kernel is approximated by landmarks (Nyström's method): words taken from toxic
and from clean texts. The machine learns from labelled sentences, each represented by its
most telling word. As a text's label does not say which of its sentences is toxic, finding
them and fitting take turns. A text is as toxic as its worst word.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_mart.llm.words import make_room, slices

# How far apart a subsequence's first and last character may lie, and what each step beyond the shortest costs.
SPAN = 5
DECAY = 0.7
GAPS = [(a, b) for a in range(1, SPAN) for b in range(1, SPAN - a + 1)]

# Subsequences are told apart by this many bits of a hash.
BITS = 18

# Longer words are judged in overlapping pieces of this length.
PIECE = 24

# Texts beyond this many characters say too little about which word made them toxic to learn from.
LEARN_CHARS = 20_000

# Slope and offset of the curve from margins to probabilities, as far as few labelled texts leave them open.
USUAL_CURVE = (6.0, -3.0)

# Margin of a text without words.
NOTHING = -2.0

# Words whose margins a worker keeps.
CACHED_WORDS = 1_000_000

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
LONE_LETTERS = re.compile(r"(?<=\b\w) (?=\w\b)")
NO_LETTER = re.compile(r"[\W_]+")


class Model(NamedTuple):
    """A margin for every subsequence, and the curve from a text's margin to a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def words(text: str) -> list[str]:
    """The words of a text in lower case; letters set apart one by one are read together."""
    return LONE_LETTERS.sub("", text.lower()).split()


def pieces(word: str) -> list[str]:
    """What is judged of a word: its letters and digits, cut if there are many."""
    if len(word) <= PIECE and word.isalnum():
        return [word]
    plain = NO_LETTER.sub("", word)
    return [plain[k:k + PIECE] for k in range(0, max(len(plain) - PIECE // 2, 1), PIECE // 2)] if plain else []


def subsequences(strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(string's number, subsequence's bucket, weight)``, each string scaled to length 1.

    A string's edges count as characters.
    """
    code = np.frombuffer(("\x01" + "\x02\x01".join(strings) + "\x02").encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.cumsum(code == 1) - 1
    lengths = np.array([len(s) + 2 for s in strings])
    scale = np.sqrt(sum(DECAY ** (2 * (a + b - 2)) * np.maximum(lengths - a - b, 0) for a, b in GAPS))
    out = []
    for a, b in GAPS:
        at = np.flatnonzero(owner[:-(a + b)] == owner[a + b:])
        mixed = (code[at] * np.uint32(0x9E3779B1) ^ code[at + a] * np.uint32(0x85EBCA77)
                 ^ code[at + a + b] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
        out.append((owner[at], mixed >> np.uint32(32 - BITS), DECAY ** (a + b - 2) / np.maximum(scale[owner[at]], 1e-9)))
    return tuple(np.concatenate(x) for x in zip(*out))


def margins(strings: list[str], weights: np.ndarray, bias: float, step: int = 20_000) -> np.ndarray:
    """The machine's value for each string; above 0 it is on the toxic side."""
    found = [np.empty(0)]
    for k in range(0, len(strings), step):
        part = strings[k:k + step]
        owner, bucket, weight = subsequences(part)
        found.append(np.bincount(owner, weights[bucket] * weight, len(part)) + bias)
    return np.concatenate(found)


def _support_vectors(rows: np.ndarray, side: np.ndarray, share: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights (the last one the bias) with the least squared hinge loss, by Newton's method."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    ridge = np.diag(np.r_[np.full(rows.shape[1] - 1, penalty), 1e-6])
    found = np.zeros(rows.shape[1])
    for _ in range(30):
        inside = side * (rows @ found) < 1
        weighted = rows[inside] * share[inside, None]
        new = np.linalg.solve(ridge + weighted.T @ rows[inside], weighted.T @ side[inside])
        if np.allclose(new, found, atol=1e-6):
            break
        found = new
    return found


def _machine(toxic: list[str], times: np.ndarray, clean: list[str], landmarks: list[str]) -> tuple[np.ndarray, float]:
    """Fit on words of both kinds; in the end a landmark is only a sum over its subsequences."""
    owner, bucket, weight = subsequences(landmarks)
    used, column = np.unique(bucket, return_inverse=True)
    table = np.zeros((len(used), len(landmarks)))
    np.add.at(table, (column, owner), weight)
    values, vectors = np.linalg.eigh(table.T @ table)
    whiten = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
    place = np.full(1 << BITS, len(used))
    place[used] = np.arange(len(used))
    table = np.vstack([table @ whiten, np.zeros(whiten.shape[1])]).astype(np.float32)
    strings, rows = toxic + clean, []
    for k in range(0, len(strings), 500):
        owner, bucket, weight = subsequences(strings[k:k + 500])
        order = np.argsort(owner, kind="stable")
        starts = np.searchsorted(owner[order], np.arange(len(strings[k:k + 500])))
        rows.append(np.add.reduceat(table[place[bucket[order]]] * weight[order, None].astype(np.float32), starts))
    share = np.r_[0.3 * len(clean) * times / times.sum(), np.ones(len(clean))]
    side = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    found = _support_vectors(np.concatenate(rows), side, share)
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = table[:-1] @ found[:-1]
    return weights, found[-1]


def _first_highest(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Position of the first highest value in each stretch."""
    size = np.diff(np.r_[starts, len(values)])
    top = np.repeat(np.maximum.reduceat(values, starts), size)
    return np.minimum.reduceat(np.where(values == top, np.arange(len(values)), len(values)), starts)


def fit(texts: list[tuple[str, int]], rounds: int = 3, landmarks: int = 224, clean_words: int = 6_000) -> tuple[np.ndarray, float]:
    """Subsequence weights and bias from texts with labels (1 toxic, 0 clean; both must occur)."""
    sentences = [(doc, found) for doc, (text, _) in enumerate(texts) for sentence in SENTENCE_END.split(text)
                 for found in [list(chain.from_iterable(map(pieces, words(sentence))))] if found]
    label = np.array([toxic for _, toxic in texts])
    vocabulary = sorted({w for _, found in sentences for w in found})
    number = {w: k for k, w in enumerate(vocabulary)}
    word = np.array([number[w] for _, found in sentences for w in found])
    doc = np.array([d for d, _ in sentences])
    size = np.array([len(found) for _, found in sentences])
    starts = np.cumsum(size) - size
    # In what share of the toxic and of the clean texts each word occurs.
    once = np.unique(np.repeat(doc, size) * len(vocabulary) + word)
    common = [np.bincount((once % len(vocabulary))[label[once // len(vocabulary)] == kind], minlength=len(vocabulary))
              / max((label == kind).sum(), 1) for kind in (0, 1)]
    in_clean = np.flatnonzero(common[0])
    # Words met in so many more toxic texts than would happen by chance are telling from the start.
    share = (common[1] * (label == 1).sum() + common[0] * (label == 0).sum()) / len(label)
    proven = common[1] * (label == 1).sum() * np.log(np.maximum(common[1], 1e-9) / share) > 6
    typical = common[0] <= common[1] / 10

    # At first, a word is as telling as its occurrence and that of its subsequences.
    least = 1 / max(label.sum(), 1)
    odds = np.zeros((2, 1 << BITS))
    for k in range(0, len(vocabulary), 20_000):
        owner, bucket, weight = subsequences(vocabulary[k:k + 20_000])
        for kind in (0, 1):
            odds[kind] += np.bincount(bucket, weight * common[kind][owner + k], 1 << BITS)
    start = np.log((odds[1] + least) / (odds[0] + least)).astype(np.float32)
    value = np.log((common[1] + least / 10) / (common[0] + least / 2)) + 0.3 * margins(vocabulary, start, 0.0)
    spread = np.random.default_rng(1).permutation(in_clean)[:clean_words]
    weights, bias = start, 0.0
    for turn in range(rounds):
        telling = word[_first_highest(value[word], starts)]
        toxic = np.flatnonzero(label[doc] == 1)
        docs, first = np.unique(doc[toxic], return_index=True)
        worst = toxic[_first_highest(value[telling[toxic]], first)]
        also = toxic[(value > 0 if turn else proven)[telling[toxic]]]
        times = Counter(telling[np.union1d(worst, also)].tolist())
        chosen = [w for w in times if typical[w]]
        hard = in_clean[np.argsort(-value[in_clean], kind="stable")][:clean_words // 3]
        clean = np.setdiff1d(np.union1d(hard, spread), chosen)
        if not chosen or not len(clean):
            break
        marks = sorted(chosen, key=lambda w: (-times[w], w))[:landmarks // 2]
        marks += [w for w in hard.tolist() if w not in marks][:landmarks - len(marks)]
        weights, bias = _machine([vocabulary[w] for w in chosen], np.array([times[w] for w in chosen], float),
                                 [vocabulary[w] for w in clean], [vocabulary[w] for w in marks])
        value = margins(vocabulary, weights, bias)
    return weights, float(bias)


def worst(texts: list[str], weights: np.ndarray, bias: float, known: dict[str, float] | None = None) -> list[float]:
    """The highest margin among each text's words. ``known`` holds margins of words met before."""
    known = {} if known is None else known
    out = []
    for part in slices(texts):
        if len(known) > CACHED_WORDS:
            known, _ = make_room(known, 0)
        found = [set(words(text)) for text in part]
        new = list(set().union(*found).difference(known))
        cut = [pieces(w) for w in new]
        value = iter(margins(list(chain.from_iterable(cut)), weights, bias).tolist())
        known.update((w, max((next(value) for _ in own), default=NOTHING)) for w, own in zip(new, cut))
        out += [max(map(known.__getitem__, own), default=NOTHING) for own in found]
    return out


def _curve(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best turns margins into probabilities (Platt's method).

    Margins count between 0 and 1 only, so that wrongly labelled texts do not flatten the curve.
    """
    toxic, clean = (label == 1).sum(), (label == 0).sum()
    wanted = np.where(label == 1, (toxic + 1) / (toxic + 2), 1 / (clean + 2))
    rows, found = np.column_stack([np.clip(margin, 0, 1), np.ones(len(margin))]), np.array(USUAL_CURVE)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        pull = rows.T @ (wanted - chance) - (found - USUAL_CURVE)
        step = np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + np.eye(2), pull)
        found = found + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(found[0]), 0.1), float(found[1])


def learn(docs: DataFrame, labels: DataFrame, per_label: int = 2_000) -> Model | None:
    """Learn from at most ``per_label`` toxic and as many clean texts, chosen by a checksum of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; rows
    with NULLs are left out). Copies of a text count once. Without texts of both kinds there
    is nothing to learn: the result is None.
    """
    order = labels.where("doc_id is not null and toxic in (0, 1)").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("order")).distinct()
    chosen = order.where("toxic = 1").orderBy("order").limit(per_label).unionByName(
        order.where("toxic = 0").orderBy("order").limit(per_label))
    # The chosen labels are few by their limit, so no text is shuffled.
    found = docs.select("doc_id", "text").where(F.length("text") <= LEARN_CHARS).join(
        F.broadcast(chosen), "doc_id").select("text", "toxic").distinct().collect()
    texts = sorted((r["text"], r["toxic"]) for r in found)
    if len({toxic for _, toxic in texts}) < 2:
        return None
    # The curve must know how the machine does on texts it has not seen.
    shuffled = [texts[k] for k in np.random.default_rng(2).permutation(len(texts))]
    unseen, seen = shuffled[::3], [t for k, t in enumerate(shuffled) if k % 3]
    slope, offset = USUAL_CURVE
    if len({toxic for _, toxic in seen}) == len({toxic for _, toxic in unseen}) == 2:
        slope, offset = _curve(np.array(worst([t for t, _ in unseen], *fit(seen))), np.array([toxic for _, toxic in unseen]))
    return Model(*fit(texts), slope, offset)


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``score``, the probability of 0 to 1 that the whole text is toxic.

    Only ``text`` is looked at. NULL and empty texts score as texts without any telling word;
    without a model every score is 0. Repeated rows are scored each, all other columns pass
    through, and an earlier ``score`` is replaced.
    """
    rest = docs.drop("score")
    if model is None:
        return rest.withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    hidden = "_text"
    while hidden in rest.columns:
        hidden += "_"

    def run(batches):
        weights, bias, slope, offset = shared.value
        known: dict[str, float] = {}
        for batch in batches:
            margin = np.array(worst([t or "" for t in batch.column(hidden).to_pylist()], weights, bias, known))
            chance = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -500, 500)))
            yield batch.drop_columns([hidden]).append_column("score", pa.array(chance, pa.float64()))

    return rest.withColumn(hidden, F.col("text").cast("string")).mapInArrow(run, rest.schema.add("score", "double"))
