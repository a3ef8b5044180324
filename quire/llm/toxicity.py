"""Toxicity of texts by a weighted lexicon.

Texts are folded before matching: letters of other scripts that look like Latin ones, and digits or signs that stand
for letters inside a word, become those letters.  An Aho-Corasick automaton then finds all terms of the lexicon in one
pass.  A term is a word or the start of one.  What lies inside an exception phrase does not count.  The weights
found are added, set against the text's length, and turned into a probability.

The lexicon is learned from labelled texts: a term's weight is the logarithm of how much likelier a toxic text is to hold it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.words import WordMemo
from quire.session import ship_package

#: Look-alike letters of the Cyrillic and Greek scripts, and the Latin letters that they stand for.
LOOK_ALIKES = ("абеорсухкмнтвіјѕԁһοαερντικ", "abeopcyxkmhtbijsdhoaepvtik")
#: Digits and signs written for letters; folded only in words that also hold a letter.
SUBSTITUTES = ("013457@$!", "oieastasi")
#: The digit 1 is written for both i and l, so these two count as one letter.
ONE_LETTER = ("l", "i")

#: Harmless phrases with words that lexicons tend to hold.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "trash talk")

#: Labelled texts that the lexicon is learned from; more are not read.
SAMPLE_ROWS = 20_000
#: Texts whose terms a task lists at a time.
TEXTS_AT_ONCE = 200
#: Lengths of the word starts that are tried as terms.
STARTS = (4, 5, 6)

_FOLD = str.maketrans(LOOK_ALIKES[0] + ONE_LETTER[0], LOOK_ALIKES[1].replace(*ONE_LETTER) + ONE_LETTER[1])
_SUBSTITUTE = str.maketrans(*SUBSTITUTES)
_SIGNS = frozenset(SUBSTITUTES[0])
_WORD = re.compile(r"[^\W\d_]+")


def folded_words(text: str) -> str:
    """The words of a text, joined by spaces, in lower case, with look-alikes and substituted letters folded.

    Folding never looks beyond white space, so what a token gives is worked out once and remembered.
    """
    return " ".join(filter(None, map(_FOLDED.__getitem__, text.split())))


def _folded(token: str) -> str:
    token = token.lower().translate(_FOLD)
    if token.isalpha():
        return token
    if not _SIGNS.isdisjoint(token) and any(map(str.isalpha, token)):
        token = _unmask(token)
    return " ".join(_WORD.findall(token))


def _unmask(token: str) -> str:
    """Signs at the end of a token are punctuation; a token mostly of digits is a number."""
    core = token.rstrip("!.,;:?")
    if 3 * sum(map(str.isalpha, core)) < len(core):
        return token
    return core.translate(_SUBSTITUTE)


_FOLDED = WordMemo(_folded)


@dataclass
class Lexicon:
    """Terms with weights, and the line that turns a text's score into log odds."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def raw(self, text: str) -> float:
        """The sum of the weights found, over the logarithm of the text's length."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(f" {term}", (len(term) + 1, weight))
            for phrase in self.exceptions:
                phrase = f" {folded_words(phrase)} "
                self._automaton.add_word(phrase, (len(phrase), None))
            self._automaton.make_automaton()
        words = folded_words(text)
        if not words or not len(self._automaton):
            return 0.0
        best: dict[int, float] = {}
        spared = []
        for end, (size, weight) in self._automaton.iter(f" {words} "):
            start = end - size + 1
            if weight is None:
                spared.append((start, end))
            else:
                best[start] = max(best.get(start, 0.0), weight)
        total = sum(w for at, w in best.items() if not any(a <= at < b for a, b in spared))
        return total / math.log(101 + words.count(" "))

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.raw(text) + self.offset))))


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # A text has hundreds of terms, so those of a whole batch would take much memory.
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            terms, toxic = [], []
            for text, label in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                words = set(folded_words(text or "").split())
                # A whole word ends with a space, so that it is not taken for the start of others.
                found = {f"{w} " for w in words if len(w) > 2} | {w[:n] for w in words for n in STARTS if len(w) >= n}
                terms += found
                toxic += [label] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(toxic, pa.int32())], names=["term", "toxic"])


def learn_lexicon(labelled: DataFrame, text: str = "text", toxic: str = "toxic", exceptions: tuple[str, ...] = EXCEPTIONS,
                  sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """A lexicon from texts labelled 1 (toxic) or 0; rows without a text or label are left out.

    At most ``sample_rows`` rows are read, in the order given by a hash of the text.  Without both labels the
    lexicon is empty and scores every text low.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).dropna()
    keys = rows.select(F.xxhash64("text").alias("key")).distinct().orderBy("key").limit(sample_rows)
    # The largest key of the sample is one number, and every worker can filter by it.
    last = keys.agg(F.max("key")).first()[0]
    if last is None:
        return Lexicon({}, exceptions, offset=-4.0)
    sample = rows.where(F.xxhash64("text") <= last).dropDuplicates(["text"])
    totals = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon({}, exceptions, offset=-4.0)
    counts = sample.mapInArrow(_candidates, "term string, toxic int").groupBy("term").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    weight = F.log((F.col("t") + 0.1) / n_toxic) - F.log((F.col("c") + 0.5) / n_clean)
    least = max(4, n_toxic // 40)
    found = counts.withColumn("weight", weight).where((F.col("t") >= least) & (F.col("weight") > 2)).orderBy(F.desc(F.col("weight") * F.sqrt("t")), "term")
    weights: dict[str, float] = {}
    # Each term stands in a fortieth of the toxic texts or more, so there are at most forty times as many as in a text.
    for row in found.collect():
        # A longer term says no more than the start that it shares with others.
        if not any(weights.get(row["term"][:n], 0) >= row["weight"] - 0.7 for n in STARTS if n < len(row["term"])):
            weights[row["term"]] = row["weight"]
    lexicon = Lexicon(weights, exceptions)
    return _calibrated(lexicon, sample)


def _calibrated(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """Fit the line by logistic regression on the sample's scores, of which at most ``SAMPLE_ROWS`` come back."""
    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lexicon.raw(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64()), batch.column("toxic")], names=["raw", "toxic"])

    rows = sample.mapInArrow(raw, "raw double, toxic int").groupBy(F.round("raw", 2).alias("raw")).agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n"))
    x, t, n = np.array([tuple(r) for r in rows.collect()], dtype=float).T
    features = np.stack([x, np.ones_like(x)], axis=1)
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ fit, -30, 30)))
        slope = features.T @ (t - n * p) - 0.05 * fit
        curve = (features * (n * p * (1 - p))[:, None]).T @ features + 0.05 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        fit += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return Lexicon(lexicon.weights, lexicon.exceptions, float(fit[0]), float(fit[1]))


def score_toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """The probability that a text is toxic; a null text counts as an empty one and scores as a text without terms."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.score(t.as_py() or "") for t in texts], pa.float64())

    return score(text)
