"""Byte-level BPE encoding and decoding.

Each match of the split pattern is merged on its own.  A rank queue holds the pairs that can merge:
one bucket per merge rank with the positions of such pairs in a linked list of tokens, and a hierarchical
bitmap over the ranks, in which find-first-set gives the lowest rank in use.  Merging changes the pairs
on both sides; their old entries stay and are skipped when they come up.  So a piece takes about as many
steps as it has bytes, however long it is, where a scan for the best pair would take the square.  Short
pieces share a queue with many others, and what they gave is remembered.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType, StructField, StructType

from quire.llm.words import spaced_pieces
from quire.session import ship_package

#: The split pattern of the public byte-level vocabularies, with white space as Unicode defines it.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Parts of texts whose ids a worker remembers, and the most characters of such a part.
MEMO_PARTS = 400_000
MEMO_CHARS = 64
#: Bytes of text, or ids, that are worked on together.
SLICE = 4_000_000


class RankQueue:
    """Buckets of positions by merge rank; ``pop`` gives the bucket of the lowest rank in use."""

    def __init__(self, ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = []
        while True:
            ranks = (ranks + 63) // 64
            self._levels.append([0] * ranks)
            if ranks == 1:
                break

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(positions)
            return
        self._buckets[rank] = [positions]
        for level in self._levels:
            was = level[rank >> 6]
            level[rank >> 6] = was | 1 << (rank & 63)
            if was:
                break
            rank >>= 6

    def pop(self) -> tuple[int, np.ndarray] | None:
        if not self._levels[-1][0]:
            return None
        rank = 0
        for level in reversed(self._levels):
            bits = level[rank]
            rank = rank << 6 | (bits & -bits).bit_length() - 1
        at = rank
        for level in self._levels:
            level[at >> 6] &= ~(1 << (at & 63))
            if level[at >> 6]:
                break
            at >>= 6
        return rank, np.unique(np.concatenate(self._buckets.pop(rank)))


class ByteBpe:
    """A vocabulary of byte strings, each with the rank that is also its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._width = max(self._bytes) + 1
        self._queue = RankQueue(self._width)
        self._split = regex.compile(pattern).findall
        self._memo: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}
        splits = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, rank = np.array(splits, dtype=np.int64).reshape(-1, 3).T
        order = np.argsort(left * self._width + right)
        #: Pairs of ids that can merge, as one number each, and the ranks of what they give.
        self._pairs, self._merged = (left * self._width + right)[order], rank[order]
        #: Tokens that can be part of one with a lower rank, which is then merged before others of their own rank.
        self._early = np.zeros(self._width, dtype=bool)
        self._early[left[left > rank]] = self._early[right[right > rank]] = True
        self._single = np.array([ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int64)
        if self._single.min() < 0:
            raise ValueError("the vocabulary lacks single bytes")
        self._first = np.array(
            [self._rank_of(a, self._single) for a in self._single]
        )

    @classmethod
    def from_lines(cls, lines: str) -> ByteBpe:
        """Read a rank file: on each line a token in base64 and its rank."""
        pairs = (line.split() for line in lines.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """The rank of the merge of two neighbouring ids, or -1."""
        key = left * self._width + right
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where(self._pairs[at] == key, self._merged[at], -1)

    def _push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks, 0, sorter=order) :]
        ranks, positions = ranks[order], positions[order]
        cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
        if len(ranks):
            for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts[:-1], cuts[1:], strict=True):
                self._queue.push(rank, positions[a:b])

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as unsigned 32-bit integers in the machine's byte order.

        All pieces share one queue and one linked list, in which nothing links one piece to the next.
        ``waits`` holds the rank at which a position merges with the next one; a queue entry of another
        rank is stale.
        """
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        ends, n = np.cumsum(sizes), len(data)
        if not n:
            return [b""] * len(pieces)
        piece = np.repeat(np.arange(len(pieces)), sizes)
        ids, after, before = self._single[data], np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends[sizes > 0] - 1] = -1
        before[(ends - sizes)[sizes > 0]] = -1
        waits = np.append(self._first[data[:-1], data[1:]], -1)
        waits[after < 0] = -1
        self._push(waits, np.arange(n))
        while (entry := self._queue.pop()) is not None:
            rank, i = entry
            i = i[waits[i] == rank]
            if len(i) > 1:
                if self._early[rank]:
                    first = np.append(True, np.diff(piece[i]) > 0)
                    if not first.all():
                        self._queue.push(rank, i[~first])
                        i = i[first]
                elif (meets := np.append(False, after[i[:-1]] == i[1:])).any():
                    # Of pairs that share tokens, the first, third and so on merge.
                    at = np.arange(len(i))
                    i = i[(at - np.maximum.accumulate(np.where(meets, 0, at))) % 2 == 0]
            elif not len(i):
                continue
            j = after[i]
            k = after[j]
            ids[i], ids[j], waits[j], after[i] = rank, -1, -1, k
            on = k >= 0
            before[k[on]] = i[on]
            waits[i] = np.where(on, self._rank_of(rank, ids[k]), -1)
            h = before[i]
            h = h[h >= 0]
            waits[h] = self._rank_of(ids[h], ids[after[h]])
            changed = np.concatenate([i, h])
            self._push(waits[changed], changed)
        stops = np.concatenate([[0], np.cumsum(ids >= 0)[ends - 1]]) * 4
        out = ids[ids >= 0].astype(np.uint32).tobytes()
        return [out[a:b] for a, b in zip(stops[:-1].tolist(), stops[1:].tolist(), strict=True)]

    def encode(self, texts: list[str]) -> list[array]:
        """The ids of each text, without special tokens."""
        parts = [spaced_pieces(text) for text in texts]
        new = set().union(*parts).difference(self._memo)
        if len(self._memo) + len(new) > MEMO_PARTS:
            self._memo.clear()
            new = set().union(*parts)
        self._learn(list(new))
        out = []
        for found in parts:
            ids = array("I")
            ids.frombytes(b"".join(map(self._memo.__getitem__, found)))
            out.append(ids)
        for part in new:
            if len(part) > MEMO_CHARS:
                del self._memo[part]
        return out

    def _learn(self, parts: list[str]) -> None:
        pieces = [self._split(part) for part in parts]
        if len(self._pieces) > MEMO_PARTS:
            self._pieces.clear()
        ids = self._pieces
        new = list(set().union(*pieces).difference(ids))
        rest = []
        for piece, encoded in zip(new, map(str.encode, new), strict=True):
            if (rank := self._ranks.get(encoded)) is None:
                rest.append((piece, encoded))
            else:
                ids[piece] = rank.to_bytes(4, sys.byteorder)
        ids.update(zip([p for p, _ in rest], self.merge([e for _, e in rest]), strict=True))
        for part, found in zip(parts, pieces, strict=True):
            self._memo[part] = ids[found[0]] if len(found) == 1 else b"".join([ids[p] for p in found])
        for piece in new:
            if len(piece) > MEMO_CHARS:
                del ids[piece]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows whose texts or ids, in its last column, are about ``SLICE`` long together; a longer row is alone or last."""
    column = batch.columns[-1]
    lengths = pc.binary_length(column) if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else pc.list_value_length(column)
    ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // SLICE)) + 1).tolist(), len(ends)]
    for start, stop in pairwise(cuts):
        yield batch.slice(start, stop - start)


@lru_cache(maxsize=2)
def _vocabulary(lines: str) -> ByteBpe:
    return ByteBpe.from_lines(lines)


def _run(lines, work, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(lines.value)
        for batch in batches:
            for rows in _slices(batch):
                yield work(bpe, rows, names)

    return run


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [text or "" for text in batch.column("_text").to_pylist()]


def _id_lists(found: list[array]) -> pa.Array:
    """Arrays of ids as one column, without a Python object for each id."""
    stops = np.cumsum([0, *map(len, found)])
    values = np.frombuffer(b"".join(ids.tobytes() for ids in found), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(values))


def _encode(bpe: ByteBpe, batch: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], _id_lists(bpe.encode(_texts(batch)))], names=names)


def _round_trip(bpe: ByteBpe, batch: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    found = bpe.encode(_texts(batch))
    texts = pa.array([bpe.decode(ids).decode("utf-8", "replace") for ids in found], pa.string())
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], _id_lists(found), texts], names=names)


def _digest(bpe: ByteBpe, batch: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    found = bpe.encode(_texts(batch))
    encoded = [sha256(_little_endian(ids)).hexdigest() for ids in found]
    decoded = [sha256(bpe.decode(ids)).hexdigest() for ids in found]
    columns = [pa.array(map(len, found), pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=names)


def _decode(bpe: ByteBpe, batch: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    texts = [bpe.decode(ids.values.to_pylist()).decode("utf-8", "replace") if ids.is_valid else None for ids in batch.column("_ids")]
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=names)


def _little_endian(ids: array) -> bytes:
    if array("I", [1]).tobytes()[0] != 1:
        ids = ids[:]
        ids.byteswap()
    return ids.tobytes()


def _mapped(df: DataFrame, source: str, alias: str, work, added: dict[str, DataType], rank_file: str) -> DataFrame:
    """``df`` with the columns that ``work`` adds to each batch, whose last column is ``source``."""
    spark = df.sparkSession
    ship_package(spark)
    with open(rank_file, encoding="ascii") as f:
        lines = spark.sparkContext.broadcast(f.read())
    rows = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in added], F.col(f"`{source}`").alias(alias))
    schema = StructType([*rows.schema.fields[:-1], *[StructField(name, kind) for name, kind in added.items()]])
    return rows.mapInArrow(_run(lines, work, schema.names), schema)


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with a column ``ids`` (array<int>): the tokens of each whole text; none for a null or empty one.

    ``rank_file`` is read by the driver program and sent to the executors; its size is that of the
    vocabulary.  A column of ``docs`` named as ``ids`` is replaced.
    """
    return _mapped(docs, text, "_text", _encode, {ids: ArrayType(IntegerType())}, rank_file)


def round_trip(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the tokens of each text and the text that they decode to, both made in one pass.

    The results are those of :func:`encode_texts` and :func:`decode_ids`, null as empty.  ``decoded`` may name the column of
    the text itself, which is then replaced.
    """
    return _mapped(docs, text, "_text", _round_trip, {ids: ArrayType(IntegerType()), decoded: StringType()}, rank_file)


def decode_ids(docs: DataFrame, rank_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with a column ``text`` that holds the text of each array of ids; null for null.

    Bytes that are not valid UTF-8, as in a cut-off array, become replacement characters.
    """
    return _mapped(docs, ids, "_ids", _decode, {text: StringType()}, rank_file)


def token_digests(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for each text, null as empty.

    The digests are those of the ids as little-endian unsigned 32-bit integers, and of the bytes that
    the ids decode to, so a table can be compared with another encoder's without storing the ids.
    """
    added = {"n_tokens": LongType(), "ids_sha256": StringType(), "decoded_sha256": StringType()}
    return _mapped(docs, text, "_text", _digest, added, rank_file)
