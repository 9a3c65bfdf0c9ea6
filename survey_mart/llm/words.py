"""Token ids of texts, looked up word by word, for tokenizers that drop white space.

Such a tokenizer always splits at a blank, so a text's ids are the ids of its
blank-free runs one after another. Words repeat, so each worker process keeps the ids
of those it has met and asks the tokenizers library only about new ones.
"""

from __future__ import annotations

import os
from itertools import chain, islice

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Ids leave the workers as little-endian unsigned 32-bit integers in one binary value:
# numpy.frombuffer(value, "<u4") reads them.
ID_BYTES = 4

# Characters of words, with an allowance for each entry, above which a worker forgets some.
CACHE_CHARS = 60_000_000
ENTRY_CHARS = 150

# Texts looked up at once; bounds the words that must be in the cache together.
SLICE_CHARS = 2_000_000

_encoders: dict[int, "WordEncoder"] = {}


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without its truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send the tokenizer file's text to the executors, which need not have the file."""
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    tokenizer = load_tokenizer(definition)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if any(ids(a + gap + b) != ids(a) + ids(b)
           for a, b in (("it's", "one"), ("A,", "7b")) for gap in (" ", "\n", " \n ")):
        raise ValueError(f"{path} keeps white space; a tokenizer that drops it is needed")
    return spark.sparkContext.broadcast(definition)


class WordSpeller:
    """Ids of single words; most go straight to the byte-pair model.

    An English word, alone or before a comma or full stop, needs neither the tokenizer's
    normalisation nor its splitting, which cost several times the merging itself. Whether
    the tokenizer treats such words that way is tried once; if not, it gets every word whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        ids = {text: self.whole([text])[0] for text in ("", ",", ".")}
        self.ends = ids
        self.direct = all(self.whole([word + end])[0] == self.merged(word.lower()) + ids[end]
                          for word in ("Word", "tokenisation", "xqzvkj", "S") for end in ids)

    def whole(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [b"".join([i.to_bytes(ID_BYTES, "little") for i in x.ids]) for x in found]

    def merged(self, stem: str) -> bytes:
        return b"".join([t.id.to_bytes(ID_BYTES, "little") for t in self.tokenizer.model.tokenize(stem)])

    def spell(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word as one binary value."""
        if not self.direct:
            return dict(zip(words, self.whole(words)))
        found, stems, others = {}, {}, []
        for word in words:
            end = word[-1:] if word.endswith((",", ".")) else ""
            stem = word[:-1] if end else word
            if stem.isascii() and stem.isalpha():
                stem = stem.lower()
                if stem not in stems:
                    stems[stem] = self.merged(stem)
                found[word] = stems[stem] + self.ends[end]
            else:
                others.append(word)
        found.update(zip(others, self.whole(others)))
        return found


def make_room(known: dict, held: int) -> tuple[dict, int]:
    """Keep the first quarter of a full cache: frequent words are met, and so learnt, first."""
    return dict(islice(known.items(), len(known) // 4)), held // 4


def slices(texts: list[str]):
    """Consecutive runs of ``texts`` of about SLICE_CHARS characters, at least one text each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def runs(text: str) -> list[str]:
    """The parts of a text between blanks and line feeds (other white space stays inside)."""
    return text.replace("\n", " ").split(" ")


class WordEncoder:
    """Encodes texts with a cache of the words met so far."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.speller = WordSpeller(self.tokenizer)
        self.ids: dict[str, bytes] = {}
        self.held = 0

    @classmethod
    def of_worker(cls, shared: Broadcast) -> "WordEncoder":
        """This worker process's encoder; its cache lives on from task to task."""
        key = hash(shared.value)
        if key not in _encoders:
            _encoders[key] = cls(shared.value)
        return _encoders[key]

    def learn(self, rows: list[list[str]]) -> None:
        """Make sure that every word of ``rows`` is in the cache."""
        words = set(chain.from_iterable(rows))
        if self.held > CACHE_CHARS:
            self.ids, self.held = make_room(self.ids, self.held)
        new = words.difference(self.ids)
        self.held += sum(map(len, new)) + ENTRY_CHARS * len(new)
        self.ids.update(self.speller.spell(list(new)))

    def encode(self, texts: list[str]):
        """Yield each text's ids, without special tokens added, as one binary value."""
        for part in slices(texts):
            rows = [runs(text) for text in part]
            self.learn(rows)
            for row in rows:
                yield b"".join(map(self.ids.__getitem__, row))
