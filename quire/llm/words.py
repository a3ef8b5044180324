"""Words of a text as arrays of 64-bit numbers, for operators that work with numpy inside Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Distinct words a worker remembers before it starts afresh.
MEMO_WORDS = 300_000

#: Lower-cases A to Z and nothing else, over UTF-8 bytes.
ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


class WordMemo(dict):
    """Maps a word to a value worked out once; cleared when it grows beyond ``limit`` words."""

    def __init__(self, value: Callable[[bytes], int], limit: int = MEMO_WORDS):
        super().__init__()
        self._value = value
        self._limit = limit

    def __missing__(self, word):
        if len(self) >= self._limit:
            self.clear()
        value = self[word] = self._value(word)
        return value


def hash64(word: bytes) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * _MIX[1]
    x = x ^ (x >> np.uint64(27))
    x = x * _MIX[2]
    return x ^ (x >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:n] * _MIX[0]
    for k in range(1, size):
        total = (total ^ (total >> np.uint64(29))) * _MIX[1] + words[k : k + n]
    return mix(total)


def encoded_texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow string column, null as empty, one at a time."""
    for text in column.cast(pa.large_binary()):
        yield text.as_py() or b""


_IRREGULAR = re.compile(r"\s\s|[^\S \n]|\x00").search


def spaced_pieces(text: str) -> list[str]:
    """Cut a text before every space or newline that stands alone; a text with other white space stays whole.

    A tokenizer whose pieces never run across such a place, but for one space before a word, gives the same
    tokens for the parts as for the text.  Most parts are single words that can be remembered.
    """
    if _IRREGULAR(text):
        return [text]
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
