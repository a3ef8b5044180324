"""Chat transcripts in plain text, brought to one format.

Transcripts mark speakers in many ways, and not before every turn.  A hidden Markov model reads a transcript line by line.  Its
hidden states are the speaker's role and whether a turn begins; what it sees of a line are the kind of speaker marker, its length,
whether it asks, and whether a blank line stands before it.  The Viterbi algorithm gives the likeliest roles of all lines together,
from which the turns are written in one canonical form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import ship_package

ROLES = ("system", "user", "assistant")
#: Names that transcripts give to the speakers of each role.
SPEAKERS = {
    "system": "system context",
    "user": "user human you question q customer prompt instruction",
    "assistant": "assistant ai bot answer a agent response model",
}
_ROLE_OF = {name: ROLES.index(role) for role, names in SPEAKERS.items() for name in names.split()}
_MARKER = re.compile(r"\s*(?:#+ *|\*+|<\|?|\[)?([^\W\d_]{1,12})(?:\*+|\|?>|\])?(?:\s*:|(?<=[>\]])|$)\s*")

#: Two states for each role: its turn begins on this line, or goes on.
STATES = 2 * len(ROLES)
LENGTHS = (1, 40, 160, 640)
SYMBOLS = (len(ROLES) + 2) * (len(LENGTHS) + 1) * 4


def marker(line: str) -> tuple[int, int]:
    """The kind of speaker marker that a line starts with, and where it ends: a role, 3 for another name, 4 for none."""
    found = _MARKER.match(line)
    if not found or found.end() == 0:
        return 4, 0
    role = _ROLE_OF.get(found[1].lower())
    if role is None:
        return (3, 0) if ":" in found[0] else (4, 0)
    return role, found.end()


def observed(lines: list[str]) -> list[int]:
    """One symbol for each line of a transcript."""
    symbols, blank = [], True
    for line in lines:
        length = sum(len(line) >= n for n in LENGTHS)
        symbols.append(((marker(line)[0] * (len(LENGTHS) + 1) + length) * 2 + line.rstrip().endswith("?")) * 2 + blank)
        blank = not line.strip()
    return symbols


@dataclass
class SpeakerModel:
    """Log probabilities of the first state, of each next state, and of each symbol in a state."""

    first: np.ndarray
    follows: np.ndarray
    shows: np.ndarray

    def states(self, lines: list[str]) -> list[int]:
        """The likeliest states of a transcript's lines; of equal ones the first in order."""
        symbols = observed(lines)
        if not symbols:
            return []
        score = self.first + self.shows[:, symbols[0]]
        back = []
        for symbol in symbols[1:]:
            ways = score[:, None] + self.follows
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + self.shows[:, symbol]
        path = [int(score.argmax())]
        for came in reversed(back):
            path.append(int(came[path[-1]]))
        return path[::-1]

    def turns(self, text: str) -> list[tuple[str, str]]:
        """Role and text of each turn, without speaker markers; turns without text are left out."""
        lines = text.split("\n") if text.strip() else []
        turns: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.states(lines), strict=True):
            role = ROLES[state // 2]
            if state % 2 == 0 or not turns or turns[-1][0] != role:
                kind, end = marker(line)
                turns.append((role, []))
                line = line[end:] if kind < len(ROLES) else line
            turns[-1][1].append(line)
        return [(role, body) for role, found in turns if (body := "\n".join(found).strip())]


def learn_speakers(transcripts: DataFrame, lines: str = "lines") -> SpeakerModel:
    """A model from transcripts whose lines are known: an array of structs ``line``, ``role`` and ``begins``.

    Lines of other roles, and null lines, are left out.  Only counts by state and symbol reach the driver program, as many
    as the model has entries.  Without any transcript the model prefers no role.
    """
    ship_package(transcripts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for row in batch.column(0).to_pylist():
                known = [x for x in row or [] if x and x["line"] is not None and x["role"] in ROLES]
                states = [2 * ROLES.index(x["role"]) + (not x["begins"]) for x in known]
                counts.update(("shows", s, x) for s, x in zip(states, observed([x["line"] for x in known]), strict=True))
                counts.update(("follows", a, b) for a, b in zip(states, states[1:], strict=False))
                counts.update(("first", 0, s) for s in states[:1])
        if counts:
            what, a, b = zip(*counts, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(what), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(counts.values(), pa.int64())],
                                             names=["what", "a", "b", "n"])

    counts = transcripts.select(lines).mapInArrow(count, "what string, a int, b int, n bigint").groupBy("what", "a", "b").agg(F.sum("n").alias("n"))
    tables = {"first": np.full((1, STATES), 0.5), "follows": np.full((STATES, STATES), 0.1), "shows": np.full((STATES, SYMBOLS), 0.1)}
    for row in counts.collect():
        tables[row["what"]][row["a"], row["b"]] += row["n"]
    first, follows, shows = (np.log(t / t.sum(axis=1, keepdims=True)) for t in tables.values())
    return SpeakerModel(first[0], follows, shows)


def format_transcripts(transcripts: DataFrame, model: SpeakerModel, key: str = "transcript_id", text: str = "text") -> DataFrame:
    """Rows ``key, n_turns, roles, chat``, one per transcript.

    ``chat`` holds each turn as ``<|role|>``, a newline, its text, and a newline; ``roles`` names the roles in order, joined by commas.
    A null, empty or blank transcript has no turns and an empty ``chat``.
    """
    ship_package(transcripts.sparkSession)

    @F.arrow_udf("n_turns int, roles string, chat string")
    def parse(texts: pa.Array) -> pa.Array:
        found = [model.turns(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([len(t) for t in found], pa.int32()), pa.array([",".join(r for r, _ in t) for t in found], pa.string()),
             pa.array(["".join(f"<|{r}|>\n{body}\n" for r, body in t) for t in found], pa.string())], names=["n_turns", "roles", "chat"])

    return transcripts.select(F.col(key), parse(F.col(text)).alias("parsed")).select(key, "parsed.*")
