"""Token counts by a finite-state transducer.

The BPE model of a tokenizer file is compiled to a deterministic transducer that reads a word symbol by
symbol.  Each transition carries the number of tokens by which the count changes, so a word's count is
the sum along its path, and no merge is ever carried out.  States and transitions are worked out when
they are first needed.

Long texts are cut into chunks that tasks read on their own.  A chunk does not know the state in which it
starts; but white space brings the transducer to its start state from any other.  The map of a chunk,
from start state to end state and count, is therefore fixed by three things: what stands before its first
white space, the count up to its last, and what stands after that.  Such maps compose, and a parallel prefix
scan joins those of a text.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.words import WordMemo, spaced_pieces
from quire.session import ship_package

#: Characters of a text that one chunk holds.
CHUNK = 50_000
#: States a worker keeps; beyond that it drops them all and compiles afresh.
MAX_STATES = 60_000
SPACES = " \t\n\r"

#: How a byte is written in the vocabulary: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in set(_PRINTABLE)]
BYTE_SYMBOLS = [chr(b) if b in set(_PRINTABLE) else chr(256 + _OTHERS.index(b)) for b in range(256)]


class BpeTransducer:
    """Counts the tokens of one word.

    Suppose the tokens of a prefix p are known.  In BPE, any run of neighbouring tokens is itself the
    result for its text.  So the last token of p + c is a vocabulary entry t that ends there, such that t and the last
    token u before it stay apart when merged together.  A state holds, for each place where an entry that is still
    unfinished may have begun, the text since then, the token before it, and the count since then.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str):
        self._vocab, self._end = vocab, end
        self._rank = {pair: i for i, pair in enumerate(merges)}
        self._parts = {a + b: (a, b) for a, b in reversed(merges)}
        self._open = {t[:i] for t in vocab for i in range(1, len(t))}
        self._apart = WordMemo(lambda pair: self._stay_apart(*pair), 200_000)
        self._whole = WordMemo(self._is_whole, 200_000)
        self._start()

    def _start(self) -> None:
        self._states = [(("", None, 0),)]
        self._numbers = {self._states[0]: 0}
        self._steps: dict[tuple[int, str], tuple[int, int]] = {}

    def count(self, word: str) -> int:
        """Tokens of a word written in byte symbols."""
        if len(self._states) > MAX_STATES:
            self._start()
        steps, state, total = self._steps, 0, 0
        last = len(word) - 1
        for i, symbol in enumerate(word):
            if i == last:
                symbol += self._end
            step = steps.get((state, symbol))
            if step is None:
                step = steps[state, symbol] = self._compile(state, symbol)
            state, emitted = step
            total += emitted
        return total

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        entries = self._states[state]
        for since, before, count in entries:
            token = since + symbol
            if token in self._vocab and self._whole[token] and (before is None or self._apart[before, token]):
                emitted = 1 - count
                break
        else:
            raise ValueError(f"no token for {symbol!r}")
        grown = [(since + symbol, before, count + emitted) for since, before, count in entries if since + symbol in self._open]
        entries = (*grown, ("", token, 0))
        if entries not in self._numbers:
            self._numbers[entries] = len(self._states)
            self._states.append(entries)
        return self._numbers[entries], emitted

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens that stand at one edge of ``token`` while it forms, each with the rank of the merge that ends it."""
        edge, until = [], float("inf")
        while True:
            edge.append((token, until))
            if token not in self._parts:
                return edge
            until = self._rank[self._parts[token]]
            token = self._parts[token][side]

    def _stay_apart(self, left: str, right: str, limit: float = float("inf")) -> bool:
        """Whether no merge before ``limit`` joins something across the border of two tokens."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self._rank.get((a, b))
                if rank is not None and rank < min(a_until, limit) and rank <= b_until:
                    return False
        return True

    def _is_whole(self, token: str) -> bool:
        """Whether the text of an entry is that one token, which some entries never are."""
        if token not in self._parts:
            return True
        a, b = self._parts[token]
        return self._whole[a] and self._whole[b] and self._stay_apart(a, b, self._rank[a, b])


class TokenCounter:
    """Counts the tokens of texts as a tokenizer file with words in lower case and a word-end suffix gives them."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._transducer = BpeTransducer(model["vocab"], merges, model["end_of_word_suffix"] or "")
        split = next(p["pattern"]["Regex"] for p in config["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._split = regex.compile(split.replace(r"\s", r"\p{White_Space}")).findall
        specials = [t["content"] for t in config["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, specials))) if specials else None
        self._memo = WordMemo(self._count, 500_000)
        self._words = WordMemo(self._count_word)

    def count(self, text: str) -> int:
        """Tokens of a text; words between white space do not affect each other."""
        if self._special and (found := self._special.findall(text)):
            return len(found) + sum(map(self.count, self._special.split(text)))
        # One letter at a time, as the tokenizer does: a final sigma is like any other.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if len(parts := spaced_pieces(text)) == 1:
            return self._count(text)
        return sum(map(self._memo.__getitem__, parts))

    def _count(self, text: str) -> int:
        return sum(map(self._words.__getitem__, self._split(text)))

    def _count_word(self, word: str) -> int:
        symbols = word if word.isascii() and word.isprintable() else "".join([BYTE_SYMBOLS[b] for b in word.encode()])
        return self._transducer.count(symbols)

    def chunk_map(self, text: str) -> tuple[str, int | None, str]:
        """A chunk's state map: text before the first white space, count up to the last, text after it.

        Without white space the count is None and the first text is the whole chunk.
        """
        ends = [i for i in map(text.find, SPACES) if i >= 0]
        if not ends:
            return text, None, ""
        first, last = min(ends), max(map(text.rfind, SPACES))
        return text[:first], self.count(text[first:last]), text[last + 1 :]

    def compose(self, a: tuple, b: tuple) -> tuple:
        """The state map of two neighbouring stretches of text."""
        if a[1] is None:
            return (a[0] + b[0], b[1], b[2])
        if b[1] is None:
            return (a[0], a[1], a[2] + b[0])
        return (a[0], a[1] + self.count(a[2] + b[0]) + b[1], b[2])

    def total(self, maps: list[tuple]) -> int:
        """Tokens of a text by the maps of its chunks, joined in pairs until one is left."""
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, count, tail = maps[0]
        return self.count(head) + (count or 0) + self.count(tail)


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", limit: int = 2048) -> DataFrame:
    """Rows ``doc_id, n_bytes, n_tokens, over_limit``, one for each row of ``docs``.

    Counts are those of the whole text, without begin or end tokens.  A null text counts as empty: no bytes
    and no tokens.  The strings of special tokens inside a text count as one token each.
    ``tokenizer_file`` is read by the driver program and sent to the executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            found = [counter.chunk_map(t.as_py()) for t in batch.column("chunk")]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*found), (pa.string(), pa.int64(), pa.string()), strict=True)] if found else []
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=["row", "doc_id", "n_bytes", "at", "head", "n", "tail"])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            found = [counter.total([(m["head"], m["n"], m["tail"]) for m in row]) for row in batch.column("maps").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), whole.alias("text"))
    cuts = F.expr(f"transform(sequence(0, greatest(length(text) - 1, 0) div {CHUNK}), i -> substring(text, 1 + i * {CHUNK}, {CHUNK}))")
    chunks = rows.select("row", "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.posexplode(cuts).alias("at", "chunk"))
    mapped = chunks.mapInArrow(maps, "row bigint, doc_id bigint, n_bytes bigint, at int, head string, n bigint, tail string")
    joined = mapped.groupBy("row", "doc_id", "n_bytes").agg(F.sort_array(F.collect_list(F.struct("at", "head", "n", "tail"))).alias("maps"))
    counted = joined.drop("row").mapInArrow(totals, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
