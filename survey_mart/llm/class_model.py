"""A class-based bigram language model, learnt by exchange clustering.

Every word belongs to a class, and P(word | previous word) = P(class | previous class) *
P(word | class). Frequent words, and the endings that stand for all others, first move one by
one to the class where the training text becomes most likely. From there every word of the
text takes part: all words move at once to their likeliest class, the class counts are taken
anew, and this repeats until the text's likelihood stops rising.

A word's neighbours are counted by class, in a row of bounded length however often it occurs.
A word beyond the ``known`` most frequent ones has its own class where it is predicted; the
word after it sees the class of its ending, so that texts are scored without looking up both.

Words are what stands between ASCII white space, with A-Z lower-cased; every text closes
with one end token, which is also what its first word follows.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_mart.plans.store import scratch_root

END = b""
ENDING = 3  # bytes
UNSEEN = 0.1  # added to every count, and the count of a word never seen
FLUSH = 400_000
LEAST_GAIN = 1e-3  # of log10 likelihood for each token, below which words stop moving
COUNTED = pa.schema([("word", pa.binary()), ("n", pa.int64())])


def words(text: str | None) -> list[bytes]:
    """Lower-cased words (bytes.lower and bytes.split know ASCII only) and the end token."""
    return (text or "").encode().lower().split() + [END]


class Numbers(dict):
    """Number of a word: its own from 1 if it is known, then those of endings; 0 for all other words."""

    def __init__(self, known: list[bytes], endings: list[bytes]):
        super().__init__((word, 1 + k) for k, word in enumerate(known))
        self.endings = {ending: 1 + len(known) + k for k, ending in enumerate(endings)}
        self.size = 1 + len(known) + len(endings)

    def __missing__(self, word: bytes) -> int:
        return self.endings.get(word[-ENDING:], 0)

    def __reduce__(self):
        return Numbers, (list(self), list(self.endings))


class Model(NamedTuple):
    groups: np.ndarray  # class that the next word sees, by number
    places: np.ndarray  # own class of each known word
    counts: np.ndarray  # of each known word
    steps: np.ndarray  # log10 P(class | class before)
    sizes: np.ndarray  # log10 of each class's total count with its unseen words


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all ``texts``; counts are summed within a task before they are shuffled."""
    def count(batches):
        counts: Counter = Counter()

        def rows():
            return pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                   schema=COUNTED)

        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(words(text))
                if len(counts) > FLUSH:
                    yield rows()
                    counts.clear()
        yield rows()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, size: int) -> list[tuple]:
    """The rows ``(word, n, ...)`` of about ``size`` most frequent words, most frequent first.

    The least count comes from a short histogram, so no task and no merge handles more than the
    result. Of the words in its last step, a checksum picks as many as there is room for.
    """
    step = F.floor(8 * F.log2(F.col("n").cast("double"))).cast("int")
    histogram = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    room, chosen = size, F.lit(False)
    for at, words_there in histogram:
        if words_there > room:
            chosen = (step > at) | ((step == at) & (F.xxhash64("word") < int((room / words_there - 0.5) * 2**64)))
            break
        room -= words_there
        chosen = step >= at
    found = counts.where(chosen).toArrow().to_pydict()
    return sorted(zip(*found.values()), key=lambda x: (-x[1], x[0]))


def numbered(docs: DataFrame, numbers: Numbers) -> DataFrame:
    """``(row, doc_id, held_out, numbers, others)``: each text as 32-bit numbers, the end token first.

    ``others`` holds the words without a number of their own, in order, between line breaks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches):
        own = shared.value
        known = len(own)
        for batch in batches:
            found, others = [], []
            for text in batch.column("text").to_pylist():
                tokens = [END, *words(text)]
                at = np.fromiter(map(own.__getitem__, tokens), np.int32, len(tokens))
                found.append(at.tobytes())
                others.append(b"\n".join([tokens[k + 1] for k in np.flatnonzero(unknown(at[1:], known)).tolist()]))
            yield (batch.drop_columns(["text"]).append_column("numbers", pa.array(found, pa.binary()))
                   .append_column("others", pa.array(others, pa.binary())))

    return (docs.select("row", "doc_id", "held_out", "text")
            .mapInArrow(run, "row long, doc_id long, held_out boolean, numbers binary, others binary"))


def unknown(numbers: np.ndarray, known: int) -> np.ndarray:
    return (numbers == 0) | (numbers > known)


def neighbours(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all words before another one, of the words after them, and each pair's text in the batch."""
    texts = batch.column("numbers").to_pylist()
    found = np.frombuffer(b"".join(texts), np.int32)
    sizes = np.array([len(text) // 4 for text in texts])
    ends = np.cumsum(sizes)
    return np.delete(found, ends - 1), np.delete(found, ends - sizes), np.repeat(np.arange(len(texts)), sizes - 1)


def other_words(batch: pa.RecordBatch, missing: np.ndarray, text: np.ndarray) -> list[bytes]:
    """The words behind the ``missing`` pairs, from the texts that have any."""
    column = batch.column("others").to_pylist()
    found = [column[k] for k in np.unique(text[missing]).tolist()]
    return b"\n".join(found).split(b"\n") if found else []


def follow_counts(texts: DataFrame, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How often each value of ``after`` follows each one of ``before``, both given by number; -1 is left out."""
    height, width = int(after.max()) + 1, int(before.max()) + 1

    def count(batches):
        total = np.zeros(height * width, np.int32)
        for batch in batches:
            first, second, _ = neighbours(batch)
            at = after[second]
            np.add.at(total, (at.astype(np.int64) * width + before[first])[at >= 0], np.int32(1))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen].astype(np.int64))], names=["pair", "n"])

    counts = (texts.select("numbers").mapInArrow(count, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(height * width)
    table[counts["pair"].to_numpy()] = counts["n"].to_numpy()
    return table.reshape(height, width)


def exchange(follows: np.ndarray, classes: int, passes: int = 8) -> np.ndarray:
    """Class of each unit: units move, most frequent first, to where the text is most likely.

    The likelihood, up to a constant, is the sum of n log n over class pairs less that over
    the classes as first and as second members. Stops when a pass moves no unit.
    """
    def part(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    units = len(follows)
    total = follows.sum(axis=1) + follows.sum(axis=0)
    order = np.argsort(-total, kind="stable")
    place = np.empty(units, np.int64)
    place[order] = np.arange(units) % classes
    member = np.zeros((units, classes))
    member[np.arange(units), place] = 1
    after, before = follows @ member, follows.T @ member  # by class of the next, of the previous unit
    table = member.T @ after
    for _ in range(passes):
        moved = 0
        for unit in order[total[order] > 0].tolist():
            old, own = place[unit], follows[unit, unit]
            to, back = after[unit].copy(), before[unit].copy()
            to[old] -= own
            back[old] -= own
            table[old] -= to
            table[:, old] -= back
            table[old, old] -= own
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            # Joining class c adds `to` to its row and `back` to its column; the corner gets both.
            corner = np.diag(table)
            gain = ((part(table + to) - part(table)).sum(axis=1) + (part(table.T + back) - part(table.T)).sum(axis=1)
                    - (part(corner + to) - part(corner)) - (part(corner + back) - part(corner))
                    + part(corner + to + back + own) - part(corner)
                    - part(rows + to.sum() + own) + part(rows) - part(columns + back.sum() + own) + part(columns))
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            table[new] += to
            table[:, new] += back
            table[new, new] += own
            if new != old:
                moved += 1
                place[unit] = new
                after[:, old] -= follows[:, unit]
                after[:, new] += follows[:, unit]
                before[:, old] -= follows[unit]
                before[:, new] += follows[unit]
        if not moved:
            break
    return place


def fitted(table: np.ndarray, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``steps`` and ``sizes`` from how often classes follow each other and their numbers of words."""
    seen = table.sum(axis=0)
    expected = (seen + 1) / (seen.sum() + len(table))
    steps = np.log10((table + len(table) * expected) / (table.sum(axis=1, keepdims=True) + len(table)))
    return steps, np.log10(seen + UNSEEN * (distinct + 1))


def likeliest(near: np.ndarray, table: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """The class where each word is likeliest; ``near`` has its number of places behind each class.

    A class without words draws none, as all that is known of it is what smoothing gives it.
    """
    steps, sizes = fitted(table, distinct)
    gains = np.rint(1000 * (steps - sizes))  # whole numbers: sums do not depend on their order
    gains[:, distinct == 0] = -1e6
    return (near @ gains).argmax(axis=1)


def in_classes(near: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows each other one, and the number of words in each."""
    classes = near.shape[1]
    table = np.stack([np.bincount(places, column, classes) for column in near.T])
    return table, np.bincount(places, minlength=classes).astype(np.float64)


def other_neighbours(texts: DataFrame, groups: np.ndarray, known: int) -> DataFrame:
    """``(word, near)`` for every word without a number: how often it follows each class, as ``(class, n)``."""
    def count(batches):
        for batch in batches:
            first, second, text = neighbours(batch)
            missing = np.flatnonzero(unknown(second, known))
            yield pa.record_batch([pa.array(other_words(batch, missing, text), pa.binary()),
                                   pa.array(groups[first[missing]].astype(np.int32))], names=["word", "class"])

    # Both groupings use one shuffle. A word's list has one entry for each class at most.
    return (texts.select("numbers", "others").mapInArrow(count, "word binary, class int").repartition("word")
            .groupBy("word", "class").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("word").agg(F.collect_list(F.struct("class", "n")).alias("near")))


def near_table(batch: pa.RecordBatch, classes: int) -> np.ndarray:
    """``near`` of the batch's words as a table of words by classes."""
    near = batch.column("near")
    word = np.repeat(np.arange(len(near)), near.value_lengths().to_numpy(zero_copy_only=False))
    at, n = (near.flatten().field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
    return np.bincount(word * classes + at, n, len(near) * classes).reshape(-1, classes)


def others_in_classes(others: DataFrame, table: np.ndarray, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``in_classes`` gives for the words of ``others`` in their likeliest classes."""
    classes = len(table)

    def count(batches):
        total = np.zeros((classes + 1, classes))
        for batch in batches:
            near = near_table(batch, classes)
            follow, members = in_classes(near, likeliest(near, table, distinct))
            total[:-1] += follow
            total[-1] += members
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total.ravel()[seen])], names=["at", "n"])

    found = np.zeros((classes + 1) * classes)
    for at, n in others.select("near").mapInArrow(count, "at long, n double").groupBy("at").agg(F.sum("n")).collect():
        found[at] = n
    found = found.reshape(-1, classes)
    return found[:-1], found[-1]


def settle(near: np.ndarray, table: np.ndarray, distinct: np.ndarray, others: DataFrame | None = None):
    """Move all words to their likeliest classes until the text gets no likelier.

    Returns the classes of the known words, whose neighbours are ``near``, the class counts that
    placed all words last, and the counts that these places give.
    """
    def likelihood(x: np.ndarray) -> float:
        part = lambda n: float((n * np.log10(np.maximum(n, 1))).sum())
        return part(x) - part(x.sum(axis=0)) - part(x.sum(axis=1))

    reached = -np.inf
    while True:
        places = likeliest(near, table, distinct)
        new, members = in_classes(near, places)
        if others is not None:
            more, more_members = others_in_classes(others, table, distinct)
            new, members = new + more, members + more_members
        now = likelihood(new)
        if now - reached <= LEAST_GAIN * new.sum():
            return places, (table, distinct), (new, members)
        reached, table, distinct = now, new, members


def units_of(numbers: Numbers, frequent: int) -> np.ndarray:
    """Unit of each number: the most frequent words are one each, all others go by their ending."""
    known, size = len(numbers), len(numbers.endings)
    single = min(frequent, known)
    ending = {e: 1 + single + k for k, e in enumerate(numbers.endings)}
    rest = [ending.get(word[-ENDING:], 0) for word in list(numbers)[single:]]
    return np.array([0, *range(1, 1 + single), *rest, *range(1 + single, 1 + single + size)])


def learn(texts: DataFrame, numbers: Numbers, counts: np.ndarray, classes: int = 48,
          frequent: int = 1_000) -> tuple[Model, DataFrame]:
    """The model of numbered ``texts``, and ``(word, n, class)`` for all words that are not known.

    ``counts`` are those of the known words.
    """
    known = len(numbers)
    units = units_of(numbers, frequent)
    single = exchange(follow_counts(texts, units, units).T, classes)
    groups = single[units]
    own = np.arange(numbers.size) - 1
    own[known + 1:] = -1

    def known_neighbours() -> np.ndarray:
        found = np.zeros((known, classes))
        if known:
            part = follow_counts(texts, groups, own)
            found[:len(part), :part.shape[1]] = part
        return found

    near = known_neighbours()
    groups[1:known + 1], _, _ = settle(near, *in_classes(near, groups[1:known + 1]))
    near = known_neighbours()
    others = other_neighbours(texts, groups, known).checkpoint()
    places, last, reached = settle(near, *in_classes(near, groups[1:known + 1]), others)

    def place(batches):
        for batch in batches:
            near = near_table(batch, classes)
            yield pa.record_batch([batch.column("word"), pa.array(near.sum(axis=1).astype(np.int64)),
                                   pa.array(likeliest(near, *last).astype(np.int32))], names=["word", "n", "class"])

    return Model(groups, places, counts, *fitted(*reached)), others.mapInArrow(place, "word binary, n long, class int")


def scores(texts: DataFrame, model: Model, others: DataFrame) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, log_counts, class_score)`` for every numbered text.

    ``log_counts`` sums log10(count + 0.1) over the tokens, and ``class_score`` is the rest of the
    model's log10 probability. Known words are scored in place, all ``others`` by a join.
    """
    known = len(model.places)
    gains = model.steps - model.sizes
    # A word never seen may belong to any class; it takes the share that each keeps for such words.
    unseen = np.log10((10 ** gains).sum(axis=1))
    places = np.concatenate([[0], model.places, np.zeros(len(model.groups) - known - 1, np.int64)])
    logs = np.log10(np.concatenate([[1], model.counts + UNSEEN, np.ones(len(model.groups) - known - 1)]))
    shared = texts.sparkSession.sparkContext.broadcast((model.groups, places, logs))
    kinds = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, class_score double"
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                        ("n_known", pa.int64()), ("log_counts", pa.float64()), ("class_score", pa.float64()),
                        ("word", pa.binary()), ("before", pa.int32())])

    def table(size, **columns):
        return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
                                for f in schema], schema=schema)

    def run(batches):
        groups, places, logs = shared.value
        for batch in batches:
            size = len(batch)
            first, second, text = neighbours(batch)
            before, missing = groups[first], unknown(second, known)
            met = np.flatnonzero(~missing)
            sums = lambda values: np.bincount(text[met], values, size)
            row = batch.column("row").to_numpy()
            # No word has a blank: the text's own row finds none, and spreads evenly in the join.
            yield table(size, row=row, doc_id=batch.column("doc_id"), held_out=batch.column("held_out"),
                        n_tokens=np.bincount(text, minlength=size), n_known=np.bincount(text[met], minlength=size),
                        log_counts=sums(logs[second[met]]), class_score=sums(gains[before[met], places[second[met]]]),
                        word=[b" %d" % k for k in row.tolist()])
            missing = np.flatnonzero(missing)
            yield table(len(missing), row=row[text[missing]], word=other_words(batch, missing, text),
                        before=before[missing])

    def value(batches):
        for batch in batches:
            columns = {f.name: batch.column(f.name) for f in schema if f.name not in ("word", "before")}
            word = np.flatnonzero(batch.column("before").is_valid().to_numpy(zero_copy_only=False))
            before = batch.column("before").drop_null().to_numpy()
            n, at = (batch.column(c).fill_null(0).to_numpy()[word] for c in ("n", "class"))
            for name, found in (("n_known", (n > 0).astype(np.int64)), ("log_counts", np.log10(n + UNSEEN)),
                                ("class_score", np.where(n > 0, gains[before, at], unseen[before]))):
                whole = columns[name].fill_null(0).to_numpy().copy()
                whole[word] = found
                columns[name] = pa.array(whole)
            yield pa.record_batch(columns)

    return (texts.mapInArrow(run, f"{kinds}, word binary, before int").join(others, "word", "left")
            .mapInArrow(value, kinds).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
                 *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "log_counts", "class_score"))).drop("row"))


def number_words(counts: DataFrame, known: int = 100_000, endings: int = 600) -> tuple[Numbers, np.ndarray]:
    """Numbers for about ``known`` most frequent words and the most frequent endings, and those words' counts."""
    top = most_frequent(counts, known)
    listed = (counts.groupBy(F.expr(f"substring(word, -{ENDING}, {ENDING})").alias("ending"))
              .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(endings).collect())
    return Numbers([word for word, _ in top], [bytes(r["ending"]) for r in listed]), np.array([n for _, n in top], np.float64)


def score_documents(docs: DataFrame, known: int = 100_000) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    Learns from the rows whose ``held_out`` is false. ``score`` is the text's log10
    probability in the class model and ``base_score`` that in a model of single words; both
    leave room for words never seen. A NULL text counts as empty: one end token. Repeated
    rows are scored each; other columns are ignored.
    """
    scratch_root(docs.sparkSession)
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "held_out",
                       F.col("text").cast("string"))
    counts = word_counts(docs.where("not held_out")).checkpoint()
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    tokens, total = size["tokens"], size["tokens"] + UNSEEN * (size["distinct"] + 1)
    numbers, known_counts = number_words(counts, known)
    texts = numbered(docs, numbers).checkpoint()
    scored = scores(texts, *learn(texts.where("not held_out"), numbers, known_counts))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         (F.col("log_counts") - F.col("n_tokens") * float(np.log10(total))).alias("base_score"),
                         (F.col("log_counts") + F.col("class_score")).alias("score"))
