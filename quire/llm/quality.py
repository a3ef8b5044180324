"""Texts whose statistics are far from those of their language and source.

Each text gives a vector of statistics, transformed so that ordinary texts spread evenly.  For every language and source,
the minimum covariance determinant gives a centre and a covariance that odd texts do not pull: of all subsets with a given share of the
texts, the one whose covariance has the smallest determinant.  It is approached by concentration steps from a
start of medians: take the texts nearest to the centre, and work out centre and covariance from these alone.  All texts take part
in every step, as sums by group that are made before any exchange.  Texts too far away by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.words import WordMemo, encoded_texts, hash64, window_hashes
from quire.session import materialize, ship_package

FEATURES = ["word_length", "symbols", "repeats", "duplicate_lines", "capitals"]
#: Spread that every statistic is taken to have at least, so that one that hardly varies rejects nothing by itself.  Repeats get more:
#: one header line that comes twice is a large share of a short text.
FLOOR = np.array([0.06, 0.04, 0.2, 0.2, 0.08])
#: Share of a group's texts that the centre and covariance are made from, and number of steps.
SUPPORT, STEPS = 0.75, 4
#: Least texts of a group; those of smaller ones are judged by all texts of their language, or else by all texts.
LEAST_GROUP = 200
#: Squared distance from which a text is rejected, in units in which half of a normal group lies within ``MEDIAN``.
CUTOFF, MEDIAN = 30.0, 4.35
SYMBOLS = b"#*$%&|<>"

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(text: bytes, memo: WordMemo) -> tuple[list[int], list[float]]:
    """The counts of a text in the order of ``_COUNTS``, and its vector."""
    words = text.split()
    n = len(words)
    if not n:
        return [0] * 5, [0.0] * 5
    joined = b"".join(words)
    chars = len(joined) - sum(map(joined.count, _CONTINUATION)) if not joined.isascii() else len(joined)
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    lines = Counter(line for line in text.split(b"\n") if line.split())
    duplicate = lines.total() - len(lines)
    repeated = 0
    if n >= 3:
        windows = window_hashes(np.fromiter(map(memo.__getitem__, words), dtype=np.uint64, count=n), 3)
        _, at, times = np.unique(windows, return_inverse=True, return_counts=True)
        within = np.zeros(n, dtype=bool)
        again = times[at] > 1
        for k in range(3):
            within[k : k + len(again)] |= again
        repeated = int(within.sum())
    capitals = len(joined) - len(joined.translate(None, _CAPITALS))
    vector = [np.log(chars / n), np.sqrt(symbols / chars), np.sqrt(repeated / n), np.sqrt(duplicate / lines.total()), np.sqrt(capitals / chars)]
    return [n, chars, symbols, duplicate, repeated], vector


_CAPITALS = bytes(range(65, 91))
_CONTINUATION = [bytes([b]) for b in range(128, 192)]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memo = WordMemo(hash64)
    for batch in batches:
        found = [text_statistics(text, memo) for text in encoded_texts(batch.column("text"))]
        counts = np.array([c for c, _ in found], dtype=np.int64).reshape(-1, 5).T
        vectors = np.array([v for _, v in found], dtype=float).reshape(-1, 5).T
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, counts), *map(pa.array, vectors)],
                                         names=[*batch.schema.names[:-1], *_COUNTS, *FEATURES])


def _distance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The inverse covariance of each group from its sums."""
    d = len(FEATURES)
    for batch in batches:
        centres, inverses = [], []
        for row in batch.to_pylist():
            mean = np.array([row[f"s{i}"] for i in range(d)]) / row["n"]
            cov = np.zeros((d, d))
            for i in range(d):
                for j in range(i, d):
                    cov[i, j] = cov[j, i] = row[f"s{i}{j}"] / row["n"] - mean[i] * mean[j]
            centres.append(mean)
            inverses.append(np.linalg.inv(cov + np.diag(FLOOR**2)).ravel())
        kind = pa.list_(pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column("group"), pa.array(centres, kind), pa.array(inverses, kind)], names=["group", "centre", "inverse"])


def _squared(d: int = len(FEATURES)) -> Column:
    gap = [F.col(f) - F.get("centre", F.lit(i)) for i, f in enumerate(FEATURES)]
    return sum((gap[i] * gap[j] * F.get("inverse", F.lit(i * d + j)) * (1 if i == j else 2) for i in range(d) for j in range(i, d)), F.lit(0.0))


def _shape(rows: DataFrame) -> DataFrame:
    d = len(FEATURES)
    sums = [F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)]
    products = [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"s{i}{j}") for i in range(d) for j in range(i, d)]
    sums = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n"), *sums, *products)
    return materialize(sums.mapInArrow(_distance, "group string, centre array<double>, inverse array<double>"), "shapes")


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source",
                  cutoff: float = CUTOFF) -> DataFrame:
    """Rows ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, distance, kept``.

    A text fails at once (``base_failed``) with fewer than 50 words, or if over half of them lie in three-word windows that
    occur twice or more.  Of the others, those are kept whose squared distance from their group is at most ``cutoff``.  A null text
    counts as empty, and fails.  A null language or source is a value of its own.  There is one row for each row of ``docs``.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text"))
    schema = rows.drop("text").schema
    for name in _COUNTS:
        schema = schema.add(name, "long")
    for name in FEATURES:
        schema = schema.add(name, "double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = materialize(rows.mapInArrow(_statistics, schema).withColumn("base_failed", failed), "statistics")

    fit = stats.where(~F.col("base_failed"))
    # The level keeps a null source apart from no source.
    pair, whole = F.to_json(F.struct(F.lit(2).alias("level"), "lang", "source")), F.to_json(F.struct(F.lit(1).alias("level"), "lang"))
    sizes = fit.groupBy("lang", "source").count()
    by_lang = sizes.groupBy("lang").agg(F.sum("count").alias("in_lang")).withColumnRenamed("lang", "l")
    group = F.when(F.col("count") >= LEAST_GROUP, pair).when(F.col("in_lang") >= LEAST_GROUP, whole).otherwise("")
    groups = sizes.join(by_lang, F.col("lang").eqNullSafe(F.col("l")), "left").select(F.col("lang").alias("l"), F.col("source").alias("s"), group.alias("group"), F.array(pair, whole, F.lit("")).alias("levels"))
    groups = materialize(groups, "groups")
    # A group is estimated from all its texts, also from those that a smaller group judges.
    members = groups.select("l", "s", F.explode("levels").alias("group")).join(groups.select("group").distinct(), "group", "left_semi")
    fit = materialize(fit.join(members, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))).select("group", *FEATURES), "vectors")

    middle = fit.groupBy("group").agg(*[F.percentile_approx(f, 0.5, 1000).alias(f) for f in FEATURES])
    start = F.array(*[F.lit(float(x)) for x in np.diag(1 / FLOOR**2).ravel()])
    shape = middle.select("group", F.array(*FEATURES).alias("centre"), start.alias("inverse"))
    for _ in range(STEPS):
        near = fit.join(shape, "group").select("group", *FEATURES, _squared().alias("d"))
        edge = near.groupBy("group").agg(F.percentile_approx("d", SUPPORT, 1000).alias("edge"))
        shape = _shape(near.join(edge, "group").where("d <= edge"))
    scale = fit.join(shape, "group").select("group", _squared().alias("d")).groupBy("group").agg(F.percentile_approx("d", 0.5, 1000).alias("half"))
    # A group whose texts are all alike must not turn small differences into large ones.
    shape = materialize(shape.join(scale, "group").join(groups.drop("levels"), "group").withColumn("scale", MEDIAN / F.greatest("half", F.lit(MEDIAN))), "shapes")

    judged = stats.join(shape, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    distance = F.when(~F.col("base_failed"), _squared() * F.col("scale"))
    judged = judged.select("doc_id", *_COUNTS, "base_failed", distance.alias("distance"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))
