"""Secrets in texts: assigned passwords, access keys, and strings too random to be words.

Three kinds are found by pattern.  For the rest, every long run of key-like characters is a candidate.  A window slides over
it, and its Shannon entropy is kept up to date from the counts of the one character that enters and the one that
leaves, separately for each character class, since sixteen hexadecimal digits can't reach the entropy of sixty-four
characters.  Windows above the class's threshold are joined to one finding.  Strings on the allow-list are not reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import ship_package

#: Kinds found by pattern, in the order in which findings at one place are listed: name, pattern, and the least length of its last group.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"((?<![0-9a-f])[0-9a-f]{24,})"), 24),
]
RANDOM = "random"
#: Characters in a window.
WINDOW = 20
#: Character classes: name, characters, and the entropy in bits from which a window counts as random.
CLASSES = [
    ("hexadecimal", "0123456789abcdefABCDEF", 3.0),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 3.75),
]
#: What looks random but is no secret: UUIDs, web addresses up to their parameters, checksums of scripts, embedded files, alphabets, examples.
ALLOWED = [
    r"\b[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\b",
    r"https?://[^\s?#@]+(?![^\s?#]*@)",
    r"\bsha(?:256|384|512)-[A-Za-z0-9+/]+=*",
    r"data:[a-z]+/[a-z0-9.+-]+;base64,[A-Za-z0-9+/]+=*",
    r"(?i:[A-Za-z0-9+/_-]*(?:abcdefghij|0123456789|EXAMPLE|xxxxxx)[A-Za-z0-9+/_-]*)",
]

_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{WINDOW},}}")
_MIXED = re.compile(r"[0-9][^0-9]*[A-Za-z]|[A-Za-z][^A-Za-z]*[0-9]").search
#: c * log2(c) for every count in a window.
_WEIGHT = [0.0] + [c * log2(c) for c in range(1, WINDOW + 1)]
_SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"


def random_stretches(text: str, characters: str, least: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Start and end of the stretches whose windows all lie in the class and reach ``least`` bits."""
    found: list[tuple[int, int]] = []
    members = frozenset(characters)
    counts = dict.fromkeys(characters, 0)
    # The entropy of a full window is log2(window) - total / window, so it reaches ``least`` when total is small enough.
    total, begun, most = 0.0, 0, (log2(window) - least) * window + 1e-9
    for at, char in enumerate(text):
        if char not in members:
            for old in text[begun:at]:
                counts[old] = 0
            total, begun = 0.0, at + 1
            continue
        if at - begun == window:
            old = text[begun]
            total += _WEIGHT[counts[old] - 1] - _WEIGHT[counts[old]]
            counts[old] -= 1
            begun += 1
        total += _WEIGHT[counts[char] + 1] - _WEIGHT[counts[char]]
        counts[char] += 1
        if at - begun == window - 1 and total <= most:
            if found and begun <= found[-1][1]:
                found[-1] = (found[-1][0], at + 1)
            else:
                found.append((begun, at + 1))
    return found


def secrets_in(text: str, allowed: re.Pattern | None) -> list[tuple[int, int, str, str]]:
    """Start, end (exclusive), kind and value of each finding, by start and then kind."""
    known = [(m.start(), order, m.end(), kind) for order, (kind, pattern, least) in enumerate(PATTERNS)
             for m in pattern.finditer(text) if len(m[m.lastindex]) >= least]
    spans: list[tuple[int, int]] = []
    for m in _CANDIDATE.finditer(text):
        if _MIXED(m[0]):
            spans += [(m.start() + a, m.start() + b) for _, characters, least in CLASSES for a, b in random_stretches(m[0], characters, least)]
    if spans:
        taken = [(a, b) for a, _, b, _ in known] + [m.span() for m in (allowed.finditer(text) if allowed else ())]
        known += [(a, len(PATTERNS), b, RANDOM) for a, b in _apart(_joined(spans), _joined(taken))]
    return [(a, b, kind, text[a:b]) for a, _, b, kind in sorted(known)]


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that overlap as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a < out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _apart(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Those of ``spans`` that overlap none of ``taken``; both in order and free of overlaps."""
    at = 0
    for a, b in spans:
        while at < len(taken) and taken[at][1] <= a:
            at += 1
        if at == len(taken) or taken[at][0] >= b:
            yield a, b


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Rows ``doc_id, spans``, one per row of ``docs``.

    ``spans`` holds start, end (exclusive, in code points), kind and value of every finding, by start and then kind: ``assign`` for a
    value given to a password, token or key, ``access`` for a cloud access key, ``hex`` for a long hexadecimal number, and
    ``random`` for another string of high entropy.  ``allowed`` lists patterns of harmless strings, which suppress ``random``
    findings that they overlap.  A null or empty text has no findings; repeated rows are each searched.
    """
    ship_package(docs.sparkSession)
    harmless = re.compile("|".join(f"(?:{p})" for p in allowed)) if allowed else None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ("start", "end", "kind", "value")
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string())]))
        for batch in batches:
            found = [[dict(zip(fields, s)) for s in secrets_in(t.as_py() or "", harmless)] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(search, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {_SPANS}")
