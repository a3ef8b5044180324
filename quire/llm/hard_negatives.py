"""Hard negatives for training an embedding model: rows of another label that score nearly as high as a positive.

For every anchor, its best rows of the same label are the positives.  Each positive has a window of scores below its own
in which the negatives are sought.  The windows overlap, so they are not searched one by one:

1. The upper limits of an anchor's windows split the scores into disjoint slots, one below each limit.
2. All rows are scored against all anchors in blocks.  A block passes on its best few rows of each slot, and so does every
   task, before anything is shuffled by anchor.
3. The slots from a window's upper limit down, put one after the other, are in order of score.  The first rows of that
   sequence that reach the lower limit are the window's answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import materialize, ship_package

#: Anchors, and other rows, that are scored against each other at a time.
BLOCK = 4096
#: Scores held in memory at a time.
SCORES = 1 << 22
#: Largest sum that a double holds exactly.
_EXACT = 2.0**53

_FOUND = "anchor_id long, slot int, id long, score long"


def _finite(vector: Column) -> Column:
    """Whether a vector has neither nulls nor infinite or undefined components."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))


def _matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """Whole-numbered components, one row a vector; short vectors are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    width = int(lengths.max(initial=0))
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < _EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, ties by smaller id."""
    order = np.lexsort((ids, -scores, groups))
    ranked = groups[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.empty(0, int)
    rank = np.arange(len(ranked)) - np.repeat(first, np.diff(np.r_[first, len(ranked)]))
    return order[rank < k]


def _scored(k: int, scale: int, same: bool):
    """Scores blocks of rows against blocks of anchors; passes on the best of each slot.

    With ``same``, these are rows of the anchor's label, all in slot 0.  Otherwise they are rows of other labels, slot j holding
    the scores that reach at most the anchor's limit j, but not limit j + 1.
    """

    def score(anchors: pa.StructArray, rows: pa.StructArray) -> Iterator[pa.RecordBatch]:
        a, b = (_matrix(x.field("vector"), scale) for x in (anchors, rows))
        a_id, b_id, a_label, b_label = (x.field(f).to_numpy(zero_copy_only=False) for f in ("id", "label") for x in (anchors, rows))
        step = max(1, SCORES // max(1, len(b_id)))
        for at in range(0, len(a_id), step):
            part = slice(at, at + step)
            scores = _products(a[part], b)
            alike = a_label[part, None] == b_label
            if same:
                fits, slots = alike & (a_id[part, None] != b_id), None
            else:
                limits = [np.array(x, dtype=np.int64) for x in anchors.field("limits")[part].to_pylist()]
                width = max(map(len, limits), default=0)
                # Limits fall; an anchor with fewer of them repeats its last one, which makes empty slots.
                limits = np.array([np.r_[x, np.repeat(x[-1:], width - len(x))] for x in limits]).reshape(len(limits), width)
                fits = ~alike & (scores <= limits[:, :1])
            i, j = np.nonzero(fits)
            found = scores[i, j]
            slots = np.zeros(len(i), np.int64) if same else (found[:, None] <= limits[i]).sum(axis=1) - 1
            best = _best(i * (slots.max(initial=0) + 1) + slots, found, b_id[j], k)
            columns = [a_id[part][i[best]], slots[best].astype(np.int32), b_id[j[best]], found[best]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, rows in zip(batch["anchors"], batch["rows"]):
                yield from score(anchors.values, rows.values)

    return run


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Rows in arrays of at most ``BLOCK``, made where the rows lie."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK).to_struct_array()
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part)], [name])

    return rows.mapInArrow(pack, f"{name} array<{rows.schema.simpleString()}>")


def _search(anchors: DataFrame, rows: DataFrame, k: int, scale: int, same: bool) -> DataFrame:
    """The ``k`` best rows of every anchor and slot.

    Every block of rows meets every block of anchors once.  The pairs are dealt by both blocks, so that even a single block of
    anchors is worked on by all tasks.
    """
    spark = rows.sparkSession
    n_blocks = max(1, -(-anchors.count() // BLOCK))
    lanes = spark.sparkContext.defaultParallelism * 4
    item = F.struct(*anchors.columns)
    packed = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block")).agg(F.collect_list(item).alias("anchors"))
    packed = packed.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    met = _blocks(rows, "rows").withColumn("lane", (F.monotonically_increasing_id() + F.spark_partition_id()) % lanes)
    met = met.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    pairs = met.select(F.col("lane").cast("int"), F.col("block").cast("long"), "rows").join(packed, ["lane", "block"])
    found = pairs.select("anchors", "rows").mapInArrow(_scored(k, scale, same), _FOUND)
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256) -> DataFrame:
    """Rows ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components are multiplied by ``scale`` and rounded down.  ``anchors``
    says which rows are anchors.  An anchor's positives are the ``positives`` rows with its label and another id that score highest.
    For each, the ``negatives`` best rows of other labels are returned whose score is between ``least`` percent of the
    positive's score and that score.  Ties go to the smaller id.

    Ids and labels are whole numbers.  A row without id, label or vector, or with a component that is null, infinite or undefined,
    takes no part.  Shorter vectors count as filled up with zeros.  Repeated rows count each, but an anchor only once (the
    smallest by label and vector, if rows share its id).  An anchor without positives or negatives gives no rows.
    """
    ship_package(rows.sparkSession)
    known = rows.where(anchors.isNotNull() & F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & _finite(F.col(vector)))
    named = [F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    asked = known.where(anchors).select(*named).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.label", "r.vector")
    asked = materialize(asked, "anchors")
    known = known.select(*named)
    best = materialize(_search(asked, known, positives, scale, same=True), "positives")

    limits = best.groupBy("anchor_id").agg(F.reverse(F.array_sort(F.collect_list("score"))).alias("limits"))
    limited = asked.join(limits, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    slots = _search(limited, known, negatives, scale, same=False)
    order = F.struct((-F.col("score")).alias("below"), "id", "score")
    merged = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(order)).alias("falling"))
    window = F.filter("falling", lambda x: (x["score"] <= F.col("top")) & (x["score"] * 100 >= F.col("top") * least))
    answered = best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("top")).join(merged, "anchor_id")
    listed = answered.select("anchor_id", "positive_id", "top", F.posexplode(F.slice(window, 1, negatives)).alias("at", "n"))
    return listed.select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias("negative_id"),
                         F.col("top").alias("positive_score"), F.col("n.score").alias("negative_score"))
