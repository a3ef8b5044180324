"""The full-text query language, read into data that Spark evaluates.

Syntax: words, "quoted phrases", ``prefix*``, ``"a phrase" *``, ``^initial``,
``NEAR(a b ..., N)``, parentheses and the binary operators AND, OR and NOT
(upper case only).  Precedence, tightest first: implicit AND (juxtaposition),
NOT, AND, OR; all operators associate to the left.

A parsed query is a plain dict, so it can travel as a Spark struct:

* ``nodes``  - the expression in post-order; each node has ``idx``, ``op``
  ('leaf', 'near', 'and', 'or', 'not') and child indexes ``a``/``b``; the
  last node is the root;
* ``leaves`` - one per phrase: its text (analysed later by Spark exactly like
  stored text), whether its last token is a prefix, whether it must start
  the text, its NEAR group (-1 if none), the node that becomes true when it
  matches, and ``ancestors``: that node and every node above it;
* ``nears``  - one per NEAR group: its distance and node.

Only the query string is parsed here, per distinct query; all matching and
scoring happen in Spark over the index.
"""

from __future__ import annotations

from itertools import groupby
from unicodedata import category

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_NEAR_DISTANCE = 10
_SPECIAL = set('"()*^,+')

PLAN_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("nodes", T.ArrayType(T.StructType([
        T.StructField("idx", T.IntegerType()),
        T.StructField("op", T.StringType()),
        T.StructField("a", T.IntegerType()),
        T.StructField("b", T.IntegerType()),
    ]))),
    T.StructField("leaves", T.ArrayType(T.StructType([
        T.StructField("leaf", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("prefix", T.BooleanType()),
        T.StructField("initial", T.BooleanType()),
        T.StructField("near", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("ancestors", T.ArrayType(T.IntegerType())),
    ]))),
    T.StructField("nears", T.ArrayType(T.StructType([
        T.StructField("near", T.IntegerType()),
        T.StructField("distance", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
    ]))),
])


#: Digits of the largest NEAR distance, which fits an int, and the deepest nesting of parentheses.
MAX_DISTANCE_DIGITS = 9
MAX_NESTING = 100


class QuerySyntaxError(ValueError):
    pass


def _lex(query: str) -> list[tuple]:
    """Tokens as (kind, text); strings also have where they begin and end in the query."""
    out: list[tuple] = []
    i, n = 0, len(query)
    while i < n:
        ch = query[i]
        if ch.isspace():
            i += 1
        elif ch == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    raise QuerySyntaxError("unclosed quote")
                if query[j] == '"':
                    if j + 1 < n and query[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(query[j])
                j += 1
            out.append(("STRING", "".join(buf), i, j + 1))
            i = j + 1
        elif ch in "()*^,+":
            out.append((ch, ch))
            i += 1
        else:
            j = i
            while j < n and not query[j].isspace() and query[j] not in _SPECIAL:
                j += 1
            word = query[i:j]
            if word in ("AND", "OR", "NOT"):
                out.append((word, word))
            elif word == "NEAR" and query[j:].lstrip().startswith("("):
                out.append(("NEAR", word))
            else:
                out.append(("STRING", word, i, j))
            i = j
    return out


class _Parser:
    def __init__(self, tokens):
        self.toks = tokens
        self.pos = 0
        self.depth = 0
        self.nodes: list[dict] = []
        self.leaves: list[dict] = []
        self.nears: list[dict] = []
        self.parent: dict[int, int] = {}
        self.spans: list[list[tuple[int, int]]] = []

    def peek(self):
        return self.toks[self.pos][0] if self.pos < len(self.toks) else None

    def take(self, kind):
        if self.peek() != kind:
            raise QuerySyntaxError(f"expected {kind} at token {self.pos}")
        tok = self.toks[self.pos]
        self.pos += 1
        return tok

    def node(self, op, a=-1, b=-1):
        idx = len(self.nodes)
        self.nodes.append({"idx": idx, "op": op, "a": a, "b": b})
        for child in (a, b):
            if child >= 0 and op in ("and", "or", "not"):
                self.parent[child] = idx
        return idx

    def parse(self):
        if not self.toks:
            raise QuerySyntaxError("blank query")
        root = self.or_expr()
        if self.pos != len(self.toks):
            raise QuerySyntaxError(f"unexpected {self.peek()!r}")
        return root

    def binary(self, sub, keyword, op):
        left = sub()
        while self.peek() == keyword:
            self.pos += 1
            if self.peek() in (None, ")", "AND", "OR", "NOT", ","):
                raise QuerySyntaxError(f"dangling {keyword}")
            right = sub()
            left = self.node(op, left, right)
        return left

    def or_expr(self):
        return self.binary(self.and_expr, "OR", "or")

    def and_expr(self):
        return self.binary(self.not_expr, "AND", "and")

    def not_expr(self):
        return self.binary(self.implicit, "NOT", "not")

    def implicit(self):
        left = self.unary()
        while self.peek() in ("STRING", "(", "^", "NEAR"):
            right = self.unary()
            left = self.node("and", left, right)
        return left

    def unary(self):
        kind = self.peek()
        if kind == "(":
            self.pos += 1
            self.depth += 1
            if self.depth > MAX_NESTING:
                raise QuerySyntaxError("too many nested parentheses")
            inner = self.or_expr()
            self.take(")")
            self.depth -= 1
            return inner
        if kind == "NEAR":
            return self.near()
        if kind in ("STRING", "^"):
            return self.phrase(near=-1)
        raise QuerySyntaxError(f"unexpected {kind!r}" if kind else "query ends too early")

    def phrase(self, near):
        initial = False
        if self.peek() == "^":
            self.pos += 1
            initial = True
        parts = [self.take("STRING")]
        while self.peek() == "+":
            self.pos += 1
            parts.append(self.take("STRING"))
        prefix = False
        if self.peek() == "*":
            self.pos += 1
            prefix = True
        self.spans.append([part[2:] for part in parts])
        leaf = {"leaf": len(self.leaves), "text": " ".join(part[1] for part in parts), "prefix": prefix,
                "initial": initial, "near": near, "node": -1, "ancestors": []}
        self.leaves.append(leaf)
        if near >= 0:
            return -1
        leaf["node"] = self.node("leaf", leaf["leaf"])
        return leaf["node"]

    def near(self):
        self.take("NEAR")
        self.take("(")
        group = len(self.nears)
        first = len(self.leaves)
        while self.peek() in ("STRING", "^"):
            self.phrase(near=group)
        if len(self.leaves) == first:
            raise QuerySyntaxError("NEAR needs at least one phrase")
        distance = DEFAULT_NEAR_DISTANCE
        if self.peek() == ",":
            self.pos += 1
            text = self.take("STRING")[1]
            if not (text.isascii() and text.isdigit()):
                raise QuerySyntaxError("NEAR distance must be a number")
            if len(text.lstrip("0")) > MAX_DISTANCE_DIGITS:
                raise QuerySyntaxError("NEAR distance is too large")
            distance = int(text)
        self.take(")")
        idx = self.node("near", group)
        for leaf in self.leaves[first:]:
            leaf["node"] = idx
        self.nears.append({"near": group, "distance": distance, "node": idx,
                           "size": len(self.leaves) - first})
        return idx


def _parsed(query: str) -> _Parser:
    parser = _Parser(_lex(query))
    parser.parse()
    for leaf in parser.leaves:
        chain, node = [], leaf["node"]
        while node is not None:
            chain.append(node)
            node = parser.parent.get(node)
        leaf["ancestors"] = chain
    return parser


def parse_query(query: str | None) -> dict:
    """Parse one query; malformed or blank queries give ``ok = False`` and a message."""
    empty = {"ok": False, "error": None, "nodes": [], "leaves": [], "nears": []}
    if query is None or not query.strip():
        return {**empty, "error": "blank query"}
    try:
        parser = _parsed(query.strip())
    except QuerySyntaxError as exc:
        return {**empty, "error": str(exc)}
    return {"ok": True, "error": None, "nodes": parser.nodes, "leaves": parser.leaves, "nears": parser.nears}


def wanted_words(query: str) -> list[dict[str, int]]:
    """Where the whole words stand that a well-formed query wants to find: start and length of each.

    Prefixes, with all words of their phrase, and whatever stands to the right of a NOT are left out.
    """
    parser = _parsed(query)
    unwanted = {n["b"] for n in parser.nodes if n["op"] == "not"}
    found = []
    for leaf, spans in zip(parser.leaves, parser.spans):
        if leaf["prefix"] or unwanted.intersection(leaf["ancestors"]):
            continue
        for at, end in spans:
            for in_word, run in groupby(query[at:end], _in_word):
                run = "".join(run)
                if in_word and any(category(c) != "Mn" for c in run):
                    found.append({"start": at, "length": len(run)})
                at += len(run)
    return found


def _in_word(character: str) -> bool:
    """Whether it is a letter, a number, for private use or a combining mark."""
    kind = category(character)
    return kind[0] in "LN" or kind in ("Co", "Mn")


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())])))
def wanted_words_column(queries: pd.Series) -> pd.Series:
    """Arrow UDF: ``wanted_words`` of a column of well-formed queries."""
    return queries.map(wanted_words)


@F.pandas_udf(PLAN_TYPE)
def parse_query_column(queries: pd.Series) -> pd.DataFrame:
    """Arrow UDF: parse a column of query strings, each distinct string once per batch."""
    cache: dict = {}
    rows = []
    for q in queries:
        key = q if isinstance(q, str) else None
        if key not in cache:
            cache[key] = parse_query(key)
        rows.append(cache[key])
    return pd.DataFrame(rows, columns=["ok", "error", "nodes", "leaves", "nears"])
