"""Benchmark questions in training texts, re-parameterised ones included.

Every text becomes a template: numbers, names and units give way to placeholders of their type, and the other words are compared
without case and punctuation.  Windows of template words are then joined by hash with those of the benchmark.  A question with new
numbers or names has the same template, so its windows still match.  To tell it from a mere likeness of form, the
values behind the placeholders are compared: within one occurrence, a value of the question must always stand for the same value of the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.words import WordMemo, hash64, window_hashes
from quire.session import broadcast_if_small, materialize, ship_package

#: Words of a window, and the share of a question's windows that a text must hold.
WINDOW = 8
COVERAGE = 0.6

#: Units of measure and money that may take each other's place after a number.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l litre litres liter"
    " liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years percent"
    " dollar dollars cent cents euro euros degree degrees kmh mph".split()
)
NUMBER, NAME, UNIT = (hash64(kind) for kind in (b"<number>", b"<name>", b"<unit>"))

#: Bits of the sieve that passes every window of the benchmark; its size is fixed.
SIEVE_BITS = 22

_EDGE = re.compile(rb"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$")
_NUMBER = re.compile(rb"[+-]?[0-9][0-9.,:/]*")
_CAPITAL, _STOP, _IS_NUMBER, _IS_UNIT = 1, 2, 4, 8


def _word_value(word: bytes) -> int:
    """A word's hash without its last four bits, which hold its marks."""
    core = _EDGE.sub(b"", word)
    text = core.decode("utf-8", "replace")
    marks = _CAPITAL * text[:1].isupper() | _STOP * word.rstrip(b"\"')").endswith((b".", b"!", b"?", b":"))
    if _NUMBER.fullmatch(core):
        marks |= _IS_NUMBER
    elif text.lower() in UNITS:
        marks |= _IS_UNIT
    return hash64(text.lower().encode()) & ~15 | marks


def template(text: bytes, memo: WordMemo) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """The template words of a text as hashes, which of them are placeholders, which may be names, and the words themselves.

    A name is a capitalised word within a sentence; one that begins a sentence may be a name.  A unit counts only after a number.
    """
    words = text.split()
    values = np.fromiter(map(memo.__getitem__, words), dtype=np.uint64, count=len(words))
    marks = (values & np.uint64(15)).astype(np.uint8)
    values = values & ~np.uint64(15)
    before = np.append(np.uint8(_STOP), marks[:-1])[: len(marks)]
    number = marks & _IS_NUMBER > 0
    capital = marks & _CAPITAL > 0
    name = capital & (before & _STOP == 0)
    unit = (marks & _IS_UNIT > 0) & (before & _IS_NUMBER > 0)
    for slots, kind in ((name, NAME), (unit, UNIT), (number, NUMBER)):
        values[slots] = np.uint64(kind)
    open_ = name | unit | number
    return values, open_, capital & ~open_, words


def _windows(sieve_of):
    """Rows for the windows of each text; with a sieve, only for those that may be in the benchmark.

    A window in which a word begins a sentence and may be a name comes twice: with the word as it is, and ``named``, with a placeholder.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, sieve = WordMemo(_word_value), sieve_of() if sieve_of else None
        for batch in batches:
            rows, at, hashes, slots, named, sizes = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                values, open_, maybe, words = template((text.as_py() or "").encode(), memo)
                n = max(0, len(values) - WINDOW + 1)
                # Both versions of the text in a row, without the windows that reach from one into the other.
                windows = window_hashes(np.append(values, np.where(maybe, np.uint64(NAME), values)), WINDOW)
                windows = np.append(windows[:n], windows[len(values) :])
                found = np.append(np.ones(n, dtype=bool), windows[n:] != windows[:n])
                if sieve is not None:
                    found &= sieve[windows >> np.uint64(64 - SIEVE_BITS)]
                for i in np.flatnonzero(found).tolist():
                    again, start = divmod(i, n)
                    kept = open_ | maybe if again else open_
                    rows.append(row), at.append(start), hashes.append(int(windows[i].view(np.int64))), named.append(again > 0), sizes.append(n)
                    slots.append([_EDGE.sub(b"", words[k]).decode("utf-8", "replace").lower() for k in range(start, start + WINDOW) if kept[k]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), batch.column("row").take(pa.array(rows, pa.int64())), pa.array(at, pa.int32()),
                 pa.array(hashes, pa.int64()), pa.array(slots, pa.list_(pa.string())), pa.array(named, pa.bool_()), pa.array(sizes, pa.int32())],
                names=["id", "row", "at", "window", "slots", "named", "n"])

    return run


def _values(matches: list[dict]) -> dict | None:
    """What each value of an item stands for, or None if one stands for several."""
    values = {}
    for match in matches:
        for ours, theirs in zip(match["ours"], match["theirs"]):
            if values.setdefault(ours, theirs) != theirs:
                return None
    return values


def _occurrences(matches: list[dict], length: int) -> Iterator[tuple[int, bool]]:
    """For each place where a text may hold an item of ``length`` words: the windows found there, and whether all values are the item's own.

    Windows of one occurrence are equally far from their places in the item, but for words added or left out.
    """
    lines = defaultdict(list)
    for match in matches:
        lines[match["row"], match["there"] - match["at"]].append(match)
    lines = {place: ({m["at"] for m in line}, values) for place, line in lines.items() if (values := _values(line)) is not None}
    places = sorted(lines)
    for row, shift in places:
        near = places[bisect_left(places, (row, shift - length + 1)) : bisect_right(places, (row, shift + length - 1))]
        held, values = set(), {}
        for place in sorted(near, key=lambda p: abs(p[1] - shift)):
            more, others = lines[place]
            if not more <= held and all(values.get(ours, theirs) == theirs for ours, theirs in others.items()):
                held, values = held | more, values | others
        yield len(held), all(ours == theirs for ours, theirs in values.items())
    # The parts of an item can also lie far apart.
    if (values := _values(matches)) is not None:
        yield len({m["at"] for m in matches}), all(ours == theirs for ours, theirs in values.items())


def _best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The occurrence with most windows of each text and item, one with the item's own values first."""
    for batch in batches:
        found = []
        for n, matches in zip(batch.column("n").to_pylist(), batch.column("matches")):
            matches = matches.as_py()
            # Sentences may begin otherwise than in the item, and a literal copy may have a value changed in one place only.
            ways = (matches, [m for m in matches if not m["named"]], [m for m in matches if m["ours"] == m["theirs"]])
            found.append(max((o for way in ways for o in _occurrences(way, n + WINDOW - 1)), default=(0, False)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), batch.column("n"), pa.array([w for w, _ in found], pa.int32()), pa.array([e for _, e in found], pa.bool_())],
            names=["doc_id", "item_id", "n", "windows", "exact"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """Rows ``doc_id, item_id, coverage, exact``: benchmark items that a text holds.

    ``coverage`` is the share of the item's template windows found in one occurrence, the fullest of the text, and at least the one
    asked for.  ``exact`` tells whether the values behind its placeholders are the item's own.  An item of fewer than ``WINDOW`` words is not looked for: it
    is too short to tell from ordinary text.  Null and empty texts hold nothing.  Rows with the same id count as one text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = "id bigint, row bigint, at int, window bigint, slots array<string>, named boolean, n int"
    row = F.monotonically_increasing_id().alias("row")
    items = benchmark.select(F.col(item_id).alias("id"), row, F.col(item_text).alias("text")).where(F.size(F.split("text", r"\s+")) >= WINDOW)
    items = materialize(items.mapInArrow(_windows(None), schema), "windows")
    # One row for each place in use, at most the sieve's fixed size.
    places = items.select(F.shiftrightunsigned("window", 64 - SIEVE_BITS).cast("int").alias("i")).distinct()
    bits = np.zeros(2**SIEVE_BITS, dtype=bool)
    bits[[row["i"] for row in places.toLocalIterator()]] = True
    packed = spark.sparkContext.broadcast(np.packbits(bits).tobytes())

    def sieve() -> np.ndarray:
        return np.unpackbits(np.frombuffer(packed.value, dtype=np.uint8)).view(bool)

    found = docs.select(F.col(doc_id).alias("id"), row, F.col(text).alias("text")).mapInArrow(_windows(sieve), schema)
    found = found.select(F.col("id").alias("doc_id"), "row", F.col("at").alias("there"), "window", F.col("slots").alias("theirs"), F.col("named").alias("named_there"))
    ours = broadcast_if_small(items.select(F.col("id").alias("item_id"), "at", "window", F.col("slots").alias("ours"), "named", "n"))
    match = F.struct("row", "there", "at", "ours", "theirs", (F.col("named") | F.col("named_there")).alias("named"))
    met = found.join(ours, "window").groupBy("doc_id", "item_id", "n").agg(F.collect_list(match).alias("matches"))
    met = met.where(F.size(F.array_distinct("matches.at")) / F.col("n") >= coverage)
    held = met.mapInArrow(_best, "doc_id bigint, item_id bigint, n int, windows int, exact boolean")
    share = F.col("windows") / F.col("n")
    return held.where(share >= coverage).select("doc_id", "item_id", share.alias("coverage"), "exact")
