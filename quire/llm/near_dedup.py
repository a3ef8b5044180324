"""Near-duplicate documents by b-bit MinHash.

A document's set holds its distinct five-word shingles.  Documents are linked when their sets' Jaccard
similarity reaches a threshold, and a class is what links connect.  The steps:

1. Each set gets ``MINIMA`` minima.  The lowest byte of every minimum is packed into a signature,
   and each band of several whole minima gives one bucket key.  Documents with equal sets share one node.
2. In every bucket, the members are compared with the one that meets most others.  The signatures'
   equal bytes, corrected for chance collisions, estimate the similarity; pairs that may reach the threshold
   are confirmed on the full sets.  This joins most of a large group with one comparison per member.
3. The pairs of a bucket that are still in different classes are estimated from the signatures, in
   blocks of bounded size, and only those that may reach the threshold go on to be confirmed.

The bands follow the threshold: a pair at it shares no bucket with a probability of at most ``MISS``.
The estimate drops it with at most the same probability, so that at most 2.2e-5 of such pairs are lost in all.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.words import ASCII_LOWER, WordMemo, encoded_texts, hash64, mix, window_hashes
from quire.session import materialize, ship_package

SHINGLE = 5
MINIMA = 288
#: Most minima of a band, and the chance that the bands, and the estimate likewise, may have to lose a pair at the threshold.
MOST_ROWS, MISS = 8, 1.1e-5
#: Chance that the kept byte of two different minima agrees.
COLLISION = 1 / 256
#: Members of a bucket that one task compares with as many others at a time.
BLOCK = 2048

_FACTORS = np.random.default_rng(20).integers(0, 2**32, (2, MINIMA, 1), dtype=np.uint32)
_FACTORS[0] |= 1


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and minima of each, as many minima a band as ``MISS`` allows."""
    for rows in range(MOST_ROWS, 0, -1):
        apart = 1 - (percent / 100) ** rows
        for bands in range(1, MINIMA // rows + 1):
            if apart**bands <= MISS:
                return bands, rows
    return MINIMA, 1


def shingle_set(text: bytes, memo: WordMemo, size: int = SHINGLE) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; a text with fewer words is one shingle."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(memo.__getitem__, words), dtype=np.uint64, count=len(words))
    return np.unique(window_hashes(hashes, min(size, len(words))))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The minimum of the shingles under each of the hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 2048):
        values = _FACTORS[0] * low[None, at : at + 2048]
        values ^= _FACTORS[1]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def least_equal(percent: int) -> int:
    """The equal signature bytes that a pair at the threshold has at least, but for a chance of at most ``MISS``."""
    share = percent / 100 * (1 - COLLISION) + COLLISION
    below = 0.0
    for k in range(MINIMA):
        below += comb(MINIMA, k) * share**k * (1 - share) ** (MINIMA - k)
        if below > MISS:
            return k
    return MINIMA


def _sketch(n_bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo(hash64)
        for batch in batches:
            nodes, sizes, signatures, bands, packed = [], [], [], [], []
            for text in encoded_texts(batch.column("text")):
                shingles = shingle_set(text, memo)
                sizes.append(len(shingles))
                if not len(shingles):
                    for column in (nodes, signatures, bands, packed):
                        column.append(None)
                    continue
                nodes.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                least = minima(shingles)
                signatures.append(least.astype(np.uint8).tobytes())
                keys = least[: n_bands * rows].reshape(n_bands, rows).astype(np.uint64)
                key = np.arange(n_bands, dtype=np.uint64)
                for k in range(rows):
                    key = mix(key * np.uint64(31) + keys[:, k])
                bands.append(key.view(np.int64))
                packed.append(key.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.binary())],
                names=["doc_id", "n_shingles", "node", "signature", "bands", "keys"],
            )

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memo = WordMemo(hash64)
    for batch in batches:
        sets = [shingle_set(text, memo).tobytes() for text in encoded_texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])


def _estimated(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(f"signature_{x}").to_pylist()), dtype=np.uint8) for x in "ab")
            equal = (a == b).reshape(-1, MINIMA).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(equal >= least))

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles"), batch.column("other"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _cross_pairs(least: int):
    """Pairs of one bucket block whose classes differ and whose signatures have ``least`` equal bytes."""
    def run(group: pa.Table) -> pa.Table:
        side = group["side"].to_numpy()
        nodes, signatures, keys = (group[c].to_pylist() for c in ("node", "signature", "keys"))
        classes = np.unique(np.array(group["component"].to_pylist(), dtype=object), return_inverse=True)[1]
        signatures = np.frombuffer(b"".join(signatures), dtype=np.uint8).reshape(len(side), -1)
        keys = np.frombuffer(b"".join(keys), dtype=np.int64).reshape(len(side), -1)
        band = int(np.flatnonzero(keys[0] == group["bucket"][0].as_py())[0])
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        same = bool((side == 2).all())
        found = []
        for at, i in enumerate(left):
            others = right[at + 1 :] if same else right
            others = others[classes[others] != classes[i]]
            near = others[(signatures[others] == signatures[i]).sum(axis=1) >= least]
            # A pair that meets in several buckets is passed on by the first of them.
            for j in near[~(keys[near, :band] == keys[i, :band]).any(axis=1)]:
                found.append(sorted((nodes[i], nodes[j])))
        return pa.table({x: pa.array([pair[k] for pair in found], pa.binary()) for k, x in enumerate("ab")})

    return run


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Rows ``doc_id, n_shingles, component_id, kept``: each document's class of near duplicates.

    Documents are linked when 100 * intersection >= ``percent`` * union of their sets of distinct
    five-word shingles, over words between ASCII white space with A to Z in lower case.  ``component_id``
    is the smallest id a document can reach; ``kept`` marks the document with that id.  A document
    with one to four words has them all as its one shingle.  One without words is linked with nothing.
    Repeated rows give repeated results; a null id never wins over another id of its class.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = materialize(
        docs.mapInArrow(_sketch(*banding(percent)), "doc_id bigint, n_shingles bigint, node binary, signature binary, bands array<bigint>, keys binary"), "sketches"
    )
    links = _links(docs, sketches, percent)
    classes = connected_components(links, "a", "b")
    placed = sketches.select("doc_id", "n_shingles", "node").join(classes, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    least = placed.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    result = placed.join(least, "component", "left")
    component_id = F.coalesce("component_id", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def _links(docs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``a, b`` between nodes, enough of them to connect every class."""
    least = least_equal(percent)
    members = sketches.where("node is not null").select("node", F.explode("bands").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(members.join(shared, "bucket"), "members")
    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = members.join(weight, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    star = members.join(hubs, "bucket").where("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()

    candidates = weight.select("node")
    signatures = materialize(
        sketches.join(candidates, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("keys").alias("keys")),
        "signatures",
    )
    # One text per node; its other documents have the same set.
    owners = signatures.select("node", F.col("doc_id").alias("owner"))
    texts = docs.join(owners, F.col("doc_id") == F.col("owner")).select("node", "text")
    sets = texts.mapInArrow(_sets, "node binary, shingles binary").dropDuplicates(["node"])
    sets = materialize(sets, "sets")

    a, b = (signatures.select(F.col("node").alias(x), F.col("signature").alias(f"signature_{x}")) for x in "ab")
    near = star.join(a, "a").join(b, "b").mapInArrow(_estimated(least), "a binary, b binary")
    first = materialize(_confirmed(near, sets, percent), "links")
    classes = connected_components(first, "a", "b")

    # In a bucket of two, one is the hub: that pair has been compared.
    placed = members.where("size > 2").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    rest = placed.join(mixed.select("bucket"), "bucket").join(signatures.select("node", "signature", "keys"), "node")
    # A bucket of several blocks is compared block by block: side 2 within a block, 0 and 1 between two.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pair = F.expr(
        "transform(sequence(0, blocks - 1), x -> struct(least(x, own) as i, greatest(x, own) as j,"
        " case when x = own then 2 when own < x then 0 else 1 end as side))"
    )
    rest = rest.withColumns({"blocks": blocks, "own": own}).withColumn("p", F.explode(pair))
    rest = rest.select("bucket", "p.*", "node", "component", "signature", "keys")
    pairs = rest.groupBy("bucket", "i", "j").applyInArrow(_cross_pairs(least), "a binary, b binary")
    return first.union(_confirmed(pairs, sets, percent))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    joined = pairs.join(sets.withColumnRenamed("node", "a"), "a").join(other, "b")
    return joined.select("a", "b", "shingles", "other").mapInArrow(_confirm(percent), "a binary, b binary")
