"""Hard negatives against a plain search, on vectors made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from quire.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id long"


def plain(rows, is_anchor, k=5):
    known = [(i, [math.floor(256 * x) for x in v], c) for i, v, c, _ in rows
             if None not in (i, v, c) and all(x is not None and math.isfinite(x) for x in v)]
    firsts = {}
    for i, v, c in sorted(known, key=lambda r: (r[0], r[2])):
        firsts.setdefault(i, (v, c))
    out = []
    for a, (v, c) in firsts.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, d) for i, w, d in known)
        for top, p, _ in [s for s in scored if s[2] == c and s[1] != a][:k]:
            fits = [s for s in scored if s[2] != c and -80 * top <= -100 * s[0] <= -100 * top]
            out += [(a, p, r + 1, i, -top, -s) for r, (s, i, _) in enumerate(fits[:k])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(3)]
    made = [(i, [x + rng.gauss(0, 0.1) for x in centres[i % 3]], rng.randrange(3), 1) for i in range(400)]
    made += [(400 + i, [0.25] * 8, i % 2, 1) for i in range(150)]  # many ties
    odd = [(None, [0.1] * 8, 1, 1), (600, None, 1, 1), (601, [0.1, None], 1, 1), (602, [float("nan")] * 8, 1, 1), (603, [float("inf")] * 8, 1, 1),
           (604, [0.2] * 8, None, 1), (605, [0.5, 0.5], 1, 1), (610, [], 2, 1), (620, [-0.5] * 8, 9, 1)]
    return made + odd + made[:3]


def test_hard_negatives_equal_a_plain_search(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got = mine_hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0)
    stored = spark.createDataFrame(table.collect(), SCHEMA).collect()  # floats as stored
    expected = plain([tuple(r) for r in stored], lambda i: i % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert len(expected) > 500


def test_no_rows_or_no_anchors_give_no_negatives(spark, rows):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(False)).count() == 0
