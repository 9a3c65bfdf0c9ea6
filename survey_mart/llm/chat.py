"""Recover who speaks in chat transcripts and render every turn in one form.

A turn stored with a role keeps it, and its text, as they are. One without may hold a
message, or a pasted transcript with markers such as "User:" at the start of lines. A hidden
Markov model runs over the lines of a conversation. Its states are the roles; it sees each
line's speaker marker, its length and whether it asks something. Viterbi decoding gives the
likeliest roles, so a line without a marker, or a turn without a role, follows from its
neighbours and its own looks. How roles follow each other and what their lines look like is
counted over all conversations.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant", "tool"]
# Names under which the roles appear in transcripts.
SPEAKERS = {"system": "system", "instructions": "system", "user": "user", "human": "user", "customer": "user",
            "question": "user", "q": "user", "assistant": "assistant", "ai": "assistant", "bot": "assistant",
            "gpt": "assistant", "model": "assistant", "answer": "assistant", "a": "assistant",
            "tool": "tool", "function": "tool"}
MARKER = re.compile(r"\s*(?:#{1,4}\s*|\*\*|\[|<\|)?(%s)(?:\s*:\s*\*\*|\*\*\s*:|\]\s*:?|\|>|\s*:)\s*"
                    % "|".join(sorted(SPEAKERS, key=len, reverse=True)), re.IGNORECASE)
LOOKS = 12  # six lengths, each with and without a question mark at the end
TRUST = 0.97  # chance that a marker names the role
STAY = 0.999  # chance that a line without a marker goes on with the role of the line before it
NEVER = -1e6  # in place of the log of 0: outweighs all that the lines of a segment show
SEGMENT = 1_000  # turns decoded together

RENDERED = "conv_id long, turn long, part int, role string, text string"


class Model(NamedTuple):
    start: np.ndarray  # log P(role) of a conversation's first turn
    follow: np.ndarray  # log P(role | role of the turn before)
    looks: np.ndarray  # log P(looks of a turn's first line | role)


def stored_role(role: Column) -> Column:
    """The role that a stored speaker name stands for; NULL if it is none of them."""
    names = F.create_map(*(F.lit(x) for pair in SPEAKERS.items() for x in pair))
    return F.element_at(names, F.lower(F.trim(role)))


def look(line: str) -> int:
    return 2 * min(5, len(line).bit_length() // 2) + line.rstrip().endswith("?")


def learn(turns: DataFrame) -> Model:
    """Count over all turns with a known role; only tables of the size of the roles leave Spark."""
    line = F.substring_index("text", "\n", 1)
    size = F.length(line)
    bits = F.when(size > 0, F.floor(F.log2(size.cast("double"))) + 1).otherwise(0)
    looks = 2 * F.least(F.lit(5), F.floor(bits / 2)) + F.rtrim(line).endswith("?").cast("int")
    order = Window.partitionBy("conv_id").orderBy("turn", "text")
    known = (turns.select("conv_id", "turn", "text", stored_role(F.col("role")).alias("role")).where("role is not null")
             .select("role", F.coalesce(looks, F.lit(0)).cast("int").alias("looks"), F.lag("role").over(order).alias("before")))
    counts = known.groupBy("role", "before", "looks").count().collect()
    start, follow, seen = np.ones(len(ROLES)), np.ones((len(ROLES), len(ROLES))), np.ones((len(ROLES), LOOKS))
    for role, before, looks_like, n in counts:
        k = ROLES.index(role)
        seen[k, looks_like] += n
        if before is None:
            start[k] += n
        else:
            follow[ROLES.index(before), k] += n
    return Model(*(np.log(x / x.sum(axis=-1, keepdims=True)) for x in (start, follow, seen)))


class Line(NamedTuple):
    turn: int  # place of the stored turn in the segment
    text: str  # without its marker
    marker: int | None  # the role that its marker names
    opens: bool  # whether a speaker may change here: a stored turn begins, or a marker stands here
    given: int | None  # the role stored with the turn
    whole: str  # as written


def lines(roles: list[str | None], texts: list[str | None]) -> list[Line]:
    """The lines of stored turns; markers are looked for only in turns without a role."""
    found = []
    for turn, (role, text) in enumerate(zip(roles, texts)):
        for k, line in enumerate((text or "").split("\n")):
            written = None if role else MARKER.match(line)
            found.append(Line(turn, line[written.end():] if written else line,
                              ROLES.index(SPEAKERS[written[1].lower()]) if written else None,
                              k == 0 or written is not None, ROLES.index(role) if role else None, line))
    return found


def evidence(found: list[Line], model: Model):
    """For each line, the log chances of what it shows in each role, and of each role after that of the line before."""
    count = len(ROLES)
    stay = np.log(np.where(np.eye(count) > 0, STAY, (1 - STAY) / (count - 1)))
    named = np.log(np.where(np.eye(count) > 0, TRUST, (1 - TRUST) / (count - 1)))
    certain = np.where(np.eye(count) > 0, 0.0, NEVER)
    for line in found:
        seen = model.looks[:, look(line.text)] if line.opens else np.zeros(count)
        if line.marker is not None:
            seen = seen + named[line.marker]
        yield (seen if line.given is None else seen + certain[line.given]), model.follow if line.opens else stay


def viterbi(found: list[Line], model: Model, before: int | None = None, last: int | None = None) -> list[int]:
    """The likeliest role of each line, after a line of role ``before`` and with ``last`` as the last one, if given."""
    best, back = None, []
    for seen, follow in evidence(found, model):
        if best is None:
            best = (model.start if before is None else follow[before]) + seen
            continue
        steps = best[:, None] + follow
        back.append(steps.argmax(axis=0))
        best = steps.max(axis=0) + seen
    path = [int(best.argmax()) if last is None else last]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def crossing(found: list[Line], model: Model) -> np.ndarray:
    """The best score of all lines for each role before them (first row: none) and each role of the last one."""
    best = None
    for seen, follow in evidence(found, model):
        best = (np.vstack([model.start, follow]) if best is None else (best[:, :, None] + follow).max(axis=1)) + seen
    return best


def turns_of(found: list[Line], roles: list[int]) -> list[tuple[int, int, str, str]]:
    """``(stored turn, part, role, text)``: a new part where the role changes or a marker names it.

    Only a marker that agrees with the line's role is taken off.
    """
    out: list[tuple[int, int, str, list[str]]] = []
    for line, role in zip(found, roles):
        named = line.marker == role
        new = not out or out[-1][0] != line.turn
        text = line.text if named else line.whole
        if new or named or ROLES[role] != out[-1][2]:
            out.append((line.turn, 0 if new else out[-1][1] + 1, ROLES[role], [text]))
        else:
            out[-1][3].append(text)
    return [(turn, part, role, "\n".join(text).strip()) for turn, part, role, text in out]


def render(role: str, text: str) -> str:
    return f"<|{role}|>\n{text}\n<|end|>\n"


def pieces(batches):
    """``(piece, turns, way)`` for the turns decoded together: those of a segment, or every 2 * SEGMENT of them.

    ``way`` is the code of the roles before and at the end of the piece, from a row ahead of the turns.
    """
    place, piece, ways, held = None, 0, {}, []
    for batch in batches:
        for row in batch.to_pylist():
            at = row["conv_id"], row["segment"]
            if at != place or len(held) >= 2 * SEGMENT:
                if held:
                    yield piece, held, ways.get(piece)
                piece, ways = (piece + 1, ways) if at == place else (0, {})
                place, held = at, []
            if row["way"] is None:
                held.append(row)
            else:
                ways[row["turn"]] = row["way"]
    if held:
        yield piece, held, ways.get(piece)


def together(keyed: DataFrame) -> DataFrame:
    return keyed.repartition("conv_id", "segment").sortWithinPartitions(
        "conv_id", "segment", F.col("way").isNull(), "turn", "role", "text")


def ways_through(keyed: DataFrame, model: Model) -> DataFrame:
    """``(conv_id, segment, turn, way)`` for each piece (numbered by ``turn``) of conversations in several pieces.

    A piece gives its best score for every role before it and at its end. These small tables
    are chained along the conversation, which gives the roles at the cuts that decoding it whole gives.
    """
    def cross(batches):
        for piece, rows, _ in pieces(batches):
            scores = crossing(lines([r["role"] for r in rows], [r["text"] for r in rows]), model)
            yield pa.record_batch([pa.array([rows[0]["conv_id"]], pa.int64()), pa.array([rows[0]["segment"]], pa.int64()),
                                   pa.array([piece], pa.int64()), pa.array([scores.ravel().tolist()], pa.list_(pa.float64()))],
                                  names=["conv_id", "segment", "turn", "scores"])

    def chain(batches):
        conv, held, back, best = None, [], [], None

        def ways():
            found, role = [], int(best.argmax())
            for place, before in zip(reversed(held), reversed(back)):
                found.append((conv, *place, int(before[role]) * len(ROLES) + role))
                role = int(before[role]) - 1
            return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["conv_id", "segment", "turn", "way"])

        for batch in batches:
            for row in batch.to_pylist():
                scores = np.reshape(row["scores"], (1 + len(ROLES), len(ROLES)))
                if held and row["conv_id"] != conv:
                    yield ways()
                    held, back = [], []
                conv = row["conv_id"]
                if held:
                    steps = best[:, None] + scores[1:]
                    back.append((1 + steps.argmax(axis=0)).astype(np.int8))
                    best = steps.max(axis=0) - steps.max()
                else:
                    back.append(np.zeros(len(ROLES), np.int8))
                    best = scores[0]
                held.append((row["segment"], row["turn"]))
        if held:
            yield ways()

    # One id for a thousand turns or more, so Spark can mostly send them to every task and move no texts.
    long = (keyed.groupBy(F.col("conv_id").alias("id"))
            .agg(F.min("segment").alias("first"), F.max("segment").alias("last"), F.count(F.lit(1)).alias("n"))
            .where((F.col("first") < F.col("last")) | (F.col("n") > 2 * SEGMENT)).select("id"))
    cut = keyed.join(long, F.col("conv_id").eqNullSafe(F.col("id")), "left_semi")
    return (together(cut).mapInArrow(cross, "conv_id long, segment long, turn long, scores array<double>")
            .repartition("conv_id").sortWithinPartitions("conv_id", "segment", "turn")
            .mapInArrow(chain, "conv_id long, segment long, turn long, way long"))


def rendered_turns(turns: DataFrame, model: Model) -> DataFrame:
    """``(conv_id, turn, part, role, text)``: every stored turn as one or more rendered ones.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Texts in order of (``turn``,
    ``part``) make up the conversation. A NULL text counts as empty and still gives a turn,
    a NULL ``turn`` comes first, equal rows each give their turn; other columns are ignored.
    Conversations are decoded in segments of SEGMENT turn numbers, so that one without end
    is neither held in memory nor left to one task; the roles are those of decoding it whole.
    """
    def run(batches):
        def table(rows):
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string())
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                   names=["conv_id", "turn", "part", "role", "text"])

        out = []
        for _, rows, way in pieces(batches):
            found = lines([r["role"] for r in rows], [r["text"] for r in rows])
            before, last = (None, None) if way is None else divmod(way, len(ROLES))
            roles = viterbi(found, model, before - 1 if before else None, last)
            out += [(rows[k]["conv_id"], rows[k]["turn"], part, role, render(role, text))
                    for k, part, role, text in turns_of(found, roles)]
            if len(out) >= 10_000:
                yield table(out)
                out = []
        yield table(out)

    keyed = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), stored_role(F.col("role")).alias("role"),
                         F.col("text").cast("string"), F.lit(None).cast("long").alias("way"),
                         F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(0)).cast("long").alias("segment"))
    return together(keyed.unionByName(ways_through(keyed, model), allowMissingColumns=True)).mapInArrow(run, RENDERED)
